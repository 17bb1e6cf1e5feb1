-- Per-class report for predicting spam when the capital ratio is above 0.5.
WITH clean AS (
  SELECT min(msg_id) AS msg_id, labels, message FROM (
    SELECT msg_id,
           CASE lower(regexp_replace(v1, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS labels,
           v2 AS message
    FROM sms_messages) r
  WHERE labels IS NOT NULL AND message IS NOT NULL
  GROUP BY labels, message),
profile AS (
  SELECT msg_id, labels::INTEGER AS labels,
    length(message)::INTEGER AS char_count,
    len(regexp_extract_all(message, '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))::INTEGER AS words_count,
    len(list_filter(regexp_split_to_array(message, '[.!?]+'), lambda p: regexp_matches(p, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')))::INTEGER AS sentence_count,
    CASE WHEN len(regexp_extract_all(message, '\p{L}')) = 0 THEN 0.0
         ELSE len(regexp_extract_all(message, '\p{Lu}')) / len(regexp_extract_all(message, '\p{L}')) END AS capital_ratio,
    CASE WHEN len(regexp_extract_all(message, '[!-/:-@\[-`{-~]')) = 0 THEN 0.0
         ELSE len(regexp_extract_all(message, '[!-/:-@\[-`{-~]')) / len(list_distinct(regexp_extract_all(message, '[!-/:-@\[-`{-~]'))) END AS symbol_repetition,
    CASE WHEN len(regexp_extract_all(message, '[\p{L}\p{Nd}]')) = 0 THEN 0.0
         ELSE len(regexp_extract_all(message, '\p{Nd}')) / len(regexp_extract_all(message, '[\p{L}\p{Nd}]')) END AS digit_ratio
  FROM clean),
p AS (SELECT labels AS y, CASE WHEN capital_ratio > 0.5 THEN 1 ELSE 0 END AS yhat FROM profile),
c AS (SELECT cls, count(*) FILTER (WHERE y = cls AND yhat = cls) AS tp, count(*) FILTER (WHERE y <> cls AND yhat = cls) AS fp,
             count(*) FILTER (WHERE y = cls AND yhat <> cls) AS fn FROM p, (VALUES (0), (1)) v(cls) GROUP BY cls),
m AS (SELECT cls, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc, (tp + fn) AS sup FROM c),
k AS (SELECT cls, pr, rc, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1, sup FROM m),
tot AS (SELECT sum(sup) AS n FROM k),
acc AS (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(CASE WHEN y = yhat THEN 1.0 ELSE 0.0 END) END AS a FROM p)
SELECT cls::VARCHAR AS row_label, pr AS precision, rc AS recall, f1, sup::BIGINT AS support FROM k
UNION ALL SELECT 'accuracy', a, a, a, n::BIGINT FROM acc, tot
UNION ALL SELECT 'macro avg', avg(pr), avg(rc), avg(f1), (SELECT n FROM tot)::BIGINT FROM k
UNION ALL SELECT 'weighted avg', CASE WHEN sum(sup) = 0 THEN 0.0 ELSE sum(pr * sup) / sum(sup) END,
  CASE WHEN sum(sup) = 0 THEN 0.0 ELSE sum(rc * sup) / sum(sup) END,
  CASE WHEN sum(sup) = 0 THEN 0.0 ELSE sum(f1 * sup) / sum(sup) END, (SELECT n FROM tot)::BIGINT FROM k
