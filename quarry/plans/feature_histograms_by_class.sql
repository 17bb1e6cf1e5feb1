-- Per-class bin counts of the six features on shared 10-bin edges.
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
long AS (
  SELECT 'char_count' AS feature, 0 AS fi, msg_id, labels, char_count::DOUBLE AS x FROM profile
  UNION ALL SELECT 'words_count' AS feature, 1 AS fi, msg_id, labels, words_count::DOUBLE AS x FROM profile
  UNION ALL SELECT 'sentence_count' AS feature, 2 AS fi, msg_id, labels, sentence_count::DOUBLE AS x FROM profile
  UNION ALL SELECT 'capital_ratio' AS feature, 3 AS fi, msg_id, labels, capital_ratio::DOUBLE AS x FROM profile
  UNION ALL SELECT 'symbol_repetition' AS feature, 4 AS fi, msg_id, labels, symbol_repetition::DOUBLE AS x FROM profile
  UNION ALL SELECT 'digit_ratio' AS feature, 5 AS fi, msg_id, labels, digit_ratio::DOUBLE AS x FROM profile),
edges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM long GROUP BY feature),
binned AS (
  SELECT l.*, e.lo, e.hi,
    CASE WHEN e.hi = e.lo THEN 0 ELSE least(floor(10 * (l.x - e.lo) / (e.hi - e.lo)), 9) END::INTEGER AS bin
  FROM long l JOIN edges e USING (feature))
SELECT feature, labels, bin, lo + bin * (hi - lo) / 10 AS bin_lo, lo + (bin + 1) * (hi - lo) / 10 AS bin_hi,
       count(*)::BIGINT AS n
FROM binned GROUP BY feature, labels, bin, lo, hi
