-- ASCII alphanumeric tokens of each lower-cased message.
WITH clean AS (
  SELECT min(msg_id) AS msg_id, labels, message FROM (
    SELECT msg_id,
           CASE lower(regexp_replace(v1, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS labels,
           v2 AS message
    FROM sms_messages) r
  WHERE labels IS NOT NULL AND message IS NOT NULL
  GROUP BY labels, message),
toks AS (
  SELECT msg_id, labels::INTEGER AS labels,
    list_filter(list_transform(list_filter(regexp_extract_all(lower(message), '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'),
                                           lambda t: regexp_full_match(t, '[\p{L}\p{Nd}]+')),
                               lambda t: regexp_replace(t, '[^\x{00}-\x{7F}]', '', 'g')),
                lambda t: t <> '') AS tokens
  FROM clean)
SELECT msg_id, tokens FROM toks
