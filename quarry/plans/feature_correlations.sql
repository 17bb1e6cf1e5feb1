-- Pearson correlations of the label and six features, every ordered pair.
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
SELECT 'labels' AS col_a, 'labels' AS col_b, CASE WHEN stddev_samp(labels::DOUBLE) > 0 AND stddev_samp(labels::DOUBLE) > 0 THEN 1.0 END AS corr FROM profile
UNION ALL SELECT 'labels' AS col_a, 'char_count' AS col_b, CASE WHEN stddev_samp(labels::DOUBLE) > 0 AND stddev_samp(char_count::DOUBLE) > 0 THEN covar_samp(labels::DOUBLE, char_count::DOUBLE) / (stddev_samp(labels::DOUBLE) * stddev_samp(char_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'labels' AS col_a, 'words_count' AS col_b, CASE WHEN stddev_samp(labels::DOUBLE) > 0 AND stddev_samp(words_count::DOUBLE) > 0 THEN covar_samp(labels::DOUBLE, words_count::DOUBLE) / (stddev_samp(labels::DOUBLE) * stddev_samp(words_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'labels' AS col_a, 'sentence_count' AS col_b, CASE WHEN stddev_samp(labels::DOUBLE) > 0 AND stddev_samp(sentence_count::DOUBLE) > 0 THEN covar_samp(labels::DOUBLE, sentence_count::DOUBLE) / (stddev_samp(labels::DOUBLE) * stddev_samp(sentence_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'labels' AS col_a, 'capital_ratio' AS col_b, CASE WHEN stddev_samp(labels::DOUBLE) > 0 AND stddev_samp(capital_ratio::DOUBLE) > 0 THEN covar_samp(labels::DOUBLE, capital_ratio::DOUBLE) / (stddev_samp(labels::DOUBLE) * stddev_samp(capital_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'labels' AS col_a, 'symbol_repetition' AS col_b, CASE WHEN stddev_samp(labels::DOUBLE) > 0 AND stddev_samp(symbol_repetition::DOUBLE) > 0 THEN covar_samp(labels::DOUBLE, symbol_repetition::DOUBLE) / (stddev_samp(labels::DOUBLE) * stddev_samp(symbol_repetition::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'labels' AS col_a, 'digit_ratio' AS col_b, CASE WHEN stddev_samp(labels::DOUBLE) > 0 AND stddev_samp(digit_ratio::DOUBLE) > 0 THEN covar_samp(labels::DOUBLE, digit_ratio::DOUBLE) / (stddev_samp(labels::DOUBLE) * stddev_samp(digit_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'char_count' AS col_a, 'labels' AS col_b, CASE WHEN stddev_samp(char_count::DOUBLE) > 0 AND stddev_samp(labels::DOUBLE) > 0 THEN covar_samp(char_count::DOUBLE, labels::DOUBLE) / (stddev_samp(char_count::DOUBLE) * stddev_samp(labels::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'char_count' AS col_a, 'char_count' AS col_b, CASE WHEN stddev_samp(char_count::DOUBLE) > 0 AND stddev_samp(char_count::DOUBLE) > 0 THEN 1.0 END AS corr FROM profile
UNION ALL SELECT 'char_count' AS col_a, 'words_count' AS col_b, CASE WHEN stddev_samp(char_count::DOUBLE) > 0 AND stddev_samp(words_count::DOUBLE) > 0 THEN covar_samp(char_count::DOUBLE, words_count::DOUBLE) / (stddev_samp(char_count::DOUBLE) * stddev_samp(words_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'char_count' AS col_a, 'sentence_count' AS col_b, CASE WHEN stddev_samp(char_count::DOUBLE) > 0 AND stddev_samp(sentence_count::DOUBLE) > 0 THEN covar_samp(char_count::DOUBLE, sentence_count::DOUBLE) / (stddev_samp(char_count::DOUBLE) * stddev_samp(sentence_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'char_count' AS col_a, 'capital_ratio' AS col_b, CASE WHEN stddev_samp(char_count::DOUBLE) > 0 AND stddev_samp(capital_ratio::DOUBLE) > 0 THEN covar_samp(char_count::DOUBLE, capital_ratio::DOUBLE) / (stddev_samp(char_count::DOUBLE) * stddev_samp(capital_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'char_count' AS col_a, 'symbol_repetition' AS col_b, CASE WHEN stddev_samp(char_count::DOUBLE) > 0 AND stddev_samp(symbol_repetition::DOUBLE) > 0 THEN covar_samp(char_count::DOUBLE, symbol_repetition::DOUBLE) / (stddev_samp(char_count::DOUBLE) * stddev_samp(symbol_repetition::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'char_count' AS col_a, 'digit_ratio' AS col_b, CASE WHEN stddev_samp(char_count::DOUBLE) > 0 AND stddev_samp(digit_ratio::DOUBLE) > 0 THEN covar_samp(char_count::DOUBLE, digit_ratio::DOUBLE) / (stddev_samp(char_count::DOUBLE) * stddev_samp(digit_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'words_count' AS col_a, 'labels' AS col_b, CASE WHEN stddev_samp(words_count::DOUBLE) > 0 AND stddev_samp(labels::DOUBLE) > 0 THEN covar_samp(words_count::DOUBLE, labels::DOUBLE) / (stddev_samp(words_count::DOUBLE) * stddev_samp(labels::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'words_count' AS col_a, 'char_count' AS col_b, CASE WHEN stddev_samp(words_count::DOUBLE) > 0 AND stddev_samp(char_count::DOUBLE) > 0 THEN covar_samp(words_count::DOUBLE, char_count::DOUBLE) / (stddev_samp(words_count::DOUBLE) * stddev_samp(char_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'words_count' AS col_a, 'words_count' AS col_b, CASE WHEN stddev_samp(words_count::DOUBLE) > 0 AND stddev_samp(words_count::DOUBLE) > 0 THEN 1.0 END AS corr FROM profile
UNION ALL SELECT 'words_count' AS col_a, 'sentence_count' AS col_b, CASE WHEN stddev_samp(words_count::DOUBLE) > 0 AND stddev_samp(sentence_count::DOUBLE) > 0 THEN covar_samp(words_count::DOUBLE, sentence_count::DOUBLE) / (stddev_samp(words_count::DOUBLE) * stddev_samp(sentence_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'words_count' AS col_a, 'capital_ratio' AS col_b, CASE WHEN stddev_samp(words_count::DOUBLE) > 0 AND stddev_samp(capital_ratio::DOUBLE) > 0 THEN covar_samp(words_count::DOUBLE, capital_ratio::DOUBLE) / (stddev_samp(words_count::DOUBLE) * stddev_samp(capital_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'words_count' AS col_a, 'symbol_repetition' AS col_b, CASE WHEN stddev_samp(words_count::DOUBLE) > 0 AND stddev_samp(symbol_repetition::DOUBLE) > 0 THEN covar_samp(words_count::DOUBLE, symbol_repetition::DOUBLE) / (stddev_samp(words_count::DOUBLE) * stddev_samp(symbol_repetition::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'words_count' AS col_a, 'digit_ratio' AS col_b, CASE WHEN stddev_samp(words_count::DOUBLE) > 0 AND stddev_samp(digit_ratio::DOUBLE) > 0 THEN covar_samp(words_count::DOUBLE, digit_ratio::DOUBLE) / (stddev_samp(words_count::DOUBLE) * stddev_samp(digit_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'sentence_count' AS col_a, 'labels' AS col_b, CASE WHEN stddev_samp(sentence_count::DOUBLE) > 0 AND stddev_samp(labels::DOUBLE) > 0 THEN covar_samp(sentence_count::DOUBLE, labels::DOUBLE) / (stddev_samp(sentence_count::DOUBLE) * stddev_samp(labels::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'sentence_count' AS col_a, 'char_count' AS col_b, CASE WHEN stddev_samp(sentence_count::DOUBLE) > 0 AND stddev_samp(char_count::DOUBLE) > 0 THEN covar_samp(sentence_count::DOUBLE, char_count::DOUBLE) / (stddev_samp(sentence_count::DOUBLE) * stddev_samp(char_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'sentence_count' AS col_a, 'words_count' AS col_b, CASE WHEN stddev_samp(sentence_count::DOUBLE) > 0 AND stddev_samp(words_count::DOUBLE) > 0 THEN covar_samp(sentence_count::DOUBLE, words_count::DOUBLE) / (stddev_samp(sentence_count::DOUBLE) * stddev_samp(words_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'sentence_count' AS col_a, 'sentence_count' AS col_b, CASE WHEN stddev_samp(sentence_count::DOUBLE) > 0 AND stddev_samp(sentence_count::DOUBLE) > 0 THEN 1.0 END AS corr FROM profile
UNION ALL SELECT 'sentence_count' AS col_a, 'capital_ratio' AS col_b, CASE WHEN stddev_samp(sentence_count::DOUBLE) > 0 AND stddev_samp(capital_ratio::DOUBLE) > 0 THEN covar_samp(sentence_count::DOUBLE, capital_ratio::DOUBLE) / (stddev_samp(sentence_count::DOUBLE) * stddev_samp(capital_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'sentence_count' AS col_a, 'symbol_repetition' AS col_b, CASE WHEN stddev_samp(sentence_count::DOUBLE) > 0 AND stddev_samp(symbol_repetition::DOUBLE) > 0 THEN covar_samp(sentence_count::DOUBLE, symbol_repetition::DOUBLE) / (stddev_samp(sentence_count::DOUBLE) * stddev_samp(symbol_repetition::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'sentence_count' AS col_a, 'digit_ratio' AS col_b, CASE WHEN stddev_samp(sentence_count::DOUBLE) > 0 AND stddev_samp(digit_ratio::DOUBLE) > 0 THEN covar_samp(sentence_count::DOUBLE, digit_ratio::DOUBLE) / (stddev_samp(sentence_count::DOUBLE) * stddev_samp(digit_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'capital_ratio' AS col_a, 'labels' AS col_b, CASE WHEN stddev_samp(capital_ratio::DOUBLE) > 0 AND stddev_samp(labels::DOUBLE) > 0 THEN covar_samp(capital_ratio::DOUBLE, labels::DOUBLE) / (stddev_samp(capital_ratio::DOUBLE) * stddev_samp(labels::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'capital_ratio' AS col_a, 'char_count' AS col_b, CASE WHEN stddev_samp(capital_ratio::DOUBLE) > 0 AND stddev_samp(char_count::DOUBLE) > 0 THEN covar_samp(capital_ratio::DOUBLE, char_count::DOUBLE) / (stddev_samp(capital_ratio::DOUBLE) * stddev_samp(char_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'capital_ratio' AS col_a, 'words_count' AS col_b, CASE WHEN stddev_samp(capital_ratio::DOUBLE) > 0 AND stddev_samp(words_count::DOUBLE) > 0 THEN covar_samp(capital_ratio::DOUBLE, words_count::DOUBLE) / (stddev_samp(capital_ratio::DOUBLE) * stddev_samp(words_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'capital_ratio' AS col_a, 'sentence_count' AS col_b, CASE WHEN stddev_samp(capital_ratio::DOUBLE) > 0 AND stddev_samp(sentence_count::DOUBLE) > 0 THEN covar_samp(capital_ratio::DOUBLE, sentence_count::DOUBLE) / (stddev_samp(capital_ratio::DOUBLE) * stddev_samp(sentence_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'capital_ratio' AS col_a, 'capital_ratio' AS col_b, CASE WHEN stddev_samp(capital_ratio::DOUBLE) > 0 AND stddev_samp(capital_ratio::DOUBLE) > 0 THEN 1.0 END AS corr FROM profile
UNION ALL SELECT 'capital_ratio' AS col_a, 'symbol_repetition' AS col_b, CASE WHEN stddev_samp(capital_ratio::DOUBLE) > 0 AND stddev_samp(symbol_repetition::DOUBLE) > 0 THEN covar_samp(capital_ratio::DOUBLE, symbol_repetition::DOUBLE) / (stddev_samp(capital_ratio::DOUBLE) * stddev_samp(symbol_repetition::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'capital_ratio' AS col_a, 'digit_ratio' AS col_b, CASE WHEN stddev_samp(capital_ratio::DOUBLE) > 0 AND stddev_samp(digit_ratio::DOUBLE) > 0 THEN covar_samp(capital_ratio::DOUBLE, digit_ratio::DOUBLE) / (stddev_samp(capital_ratio::DOUBLE) * stddev_samp(digit_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'symbol_repetition' AS col_a, 'labels' AS col_b, CASE WHEN stddev_samp(symbol_repetition::DOUBLE) > 0 AND stddev_samp(labels::DOUBLE) > 0 THEN covar_samp(symbol_repetition::DOUBLE, labels::DOUBLE) / (stddev_samp(symbol_repetition::DOUBLE) * stddev_samp(labels::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'symbol_repetition' AS col_a, 'char_count' AS col_b, CASE WHEN stddev_samp(symbol_repetition::DOUBLE) > 0 AND stddev_samp(char_count::DOUBLE) > 0 THEN covar_samp(symbol_repetition::DOUBLE, char_count::DOUBLE) / (stddev_samp(symbol_repetition::DOUBLE) * stddev_samp(char_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'symbol_repetition' AS col_a, 'words_count' AS col_b, CASE WHEN stddev_samp(symbol_repetition::DOUBLE) > 0 AND stddev_samp(words_count::DOUBLE) > 0 THEN covar_samp(symbol_repetition::DOUBLE, words_count::DOUBLE) / (stddev_samp(symbol_repetition::DOUBLE) * stddev_samp(words_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'symbol_repetition' AS col_a, 'sentence_count' AS col_b, CASE WHEN stddev_samp(symbol_repetition::DOUBLE) > 0 AND stddev_samp(sentence_count::DOUBLE) > 0 THEN covar_samp(symbol_repetition::DOUBLE, sentence_count::DOUBLE) / (stddev_samp(symbol_repetition::DOUBLE) * stddev_samp(sentence_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'symbol_repetition' AS col_a, 'capital_ratio' AS col_b, CASE WHEN stddev_samp(symbol_repetition::DOUBLE) > 0 AND stddev_samp(capital_ratio::DOUBLE) > 0 THEN covar_samp(symbol_repetition::DOUBLE, capital_ratio::DOUBLE) / (stddev_samp(symbol_repetition::DOUBLE) * stddev_samp(capital_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'symbol_repetition' AS col_a, 'symbol_repetition' AS col_b, CASE WHEN stddev_samp(symbol_repetition::DOUBLE) > 0 AND stddev_samp(symbol_repetition::DOUBLE) > 0 THEN 1.0 END AS corr FROM profile
UNION ALL SELECT 'symbol_repetition' AS col_a, 'digit_ratio' AS col_b, CASE WHEN stddev_samp(symbol_repetition::DOUBLE) > 0 AND stddev_samp(digit_ratio::DOUBLE) > 0 THEN covar_samp(symbol_repetition::DOUBLE, digit_ratio::DOUBLE) / (stddev_samp(symbol_repetition::DOUBLE) * stddev_samp(digit_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'digit_ratio' AS col_a, 'labels' AS col_b, CASE WHEN stddev_samp(digit_ratio::DOUBLE) > 0 AND stddev_samp(labels::DOUBLE) > 0 THEN covar_samp(digit_ratio::DOUBLE, labels::DOUBLE) / (stddev_samp(digit_ratio::DOUBLE) * stddev_samp(labels::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'digit_ratio' AS col_a, 'char_count' AS col_b, CASE WHEN stddev_samp(digit_ratio::DOUBLE) > 0 AND stddev_samp(char_count::DOUBLE) > 0 THEN covar_samp(digit_ratio::DOUBLE, char_count::DOUBLE) / (stddev_samp(digit_ratio::DOUBLE) * stddev_samp(char_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'digit_ratio' AS col_a, 'words_count' AS col_b, CASE WHEN stddev_samp(digit_ratio::DOUBLE) > 0 AND stddev_samp(words_count::DOUBLE) > 0 THEN covar_samp(digit_ratio::DOUBLE, words_count::DOUBLE) / (stddev_samp(digit_ratio::DOUBLE) * stddev_samp(words_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'digit_ratio' AS col_a, 'sentence_count' AS col_b, CASE WHEN stddev_samp(digit_ratio::DOUBLE) > 0 AND stddev_samp(sentence_count::DOUBLE) > 0 THEN covar_samp(digit_ratio::DOUBLE, sentence_count::DOUBLE) / (stddev_samp(digit_ratio::DOUBLE) * stddev_samp(sentence_count::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'digit_ratio' AS col_a, 'capital_ratio' AS col_b, CASE WHEN stddev_samp(digit_ratio::DOUBLE) > 0 AND stddev_samp(capital_ratio::DOUBLE) > 0 THEN covar_samp(digit_ratio::DOUBLE, capital_ratio::DOUBLE) / (stddev_samp(digit_ratio::DOUBLE) * stddev_samp(capital_ratio::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'digit_ratio' AS col_a, 'symbol_repetition' AS col_b, CASE WHEN stddev_samp(digit_ratio::DOUBLE) > 0 AND stddev_samp(symbol_repetition::DOUBLE) > 0 THEN covar_samp(digit_ratio::DOUBLE, symbol_repetition::DOUBLE) / (stddev_samp(digit_ratio::DOUBLE) * stddev_samp(symbol_repetition::DOUBLE)) END AS corr FROM profile
UNION ALL SELECT 'digit_ratio' AS col_a, 'digit_ratio' AS col_b, CASE WHEN stddev_samp(digit_ratio::DOUBLE) > 0 AND stddev_samp(digit_ratio::DOUBLE) > 0 THEN 1.0 END AS corr FROM profile
