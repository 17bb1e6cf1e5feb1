-- Log loss and accuracy of the capital ratio as a spam probability.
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
  FROM clean)
SELECT count(*)::BIGINT AS n,
  avg(-(labels * ln(least(greatest(capital_ratio, 1e-7), 1 - 1e-7)) + (1 - labels) * ln(1 - least(greatest(capital_ratio, 1e-7), 1 - 1e-7)))) AS log_loss,
  avg(CASE WHEN (CASE WHEN capital_ratio > 0.5 THEN 1 ELSE 0 END) = labels THEN 1.0 ELSE 0.0 END) AS accuracy
FROM profile
