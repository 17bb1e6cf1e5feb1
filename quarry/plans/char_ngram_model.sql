-- Next-character counts after every context of up to four characters.
WITH clean AS (
  SELECT min(msg_id) AS msg_id, labels, message FROM (
    SELECT msg_id,
           CASE lower(regexp_replace(v1, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS labels,
           v2 AS message
    FROM sms_messages) r
  WHERE labels IS NOT NULL AND message IS NOT NULL
  GROUP BY labels, message),
spam AS (
  SELECT msg_id, message FROM clean
  WHERE labels = 1 AND (('0x' || substr(md5('42:' || msg_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) >= 0.36),
cps AS (SELECT msg_id, regexp_extract_all(message, '(?s).') AS c FROM spam),
pos AS (SELECT c, j FROM cps CROSS JOIN LATERAL (SELECT unnest(range(0, len(c))) AS j) t),
ctx AS (SELECT array_to_string(c[j - k + 1:j], '') AS context, c[j + 1] AS next_char
        FROM pos CROSS JOIN LATERAL (SELECT unnest(range(0, least(4, j) + 1)) AS k) t)
SELECT context, next_char, count(*)::BIGINT AS n FROM ctx GROUP BY ALL
