-- 64/16/20 split by u(msg_id, '42').
WITH clean AS (
  SELECT min(msg_id) AS msg_id, labels, message FROM (
    SELECT msg_id,
           CASE lower(regexp_replace(v1, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS labels,
           v2 AS message
    FROM sms_messages) r
  WHERE labels IS NOT NULL AND message IS NOT NULL
  GROUP BY labels, message),
s AS (SELECT msg_id, labels::INTEGER AS labels, (('0x' || substr(md5('42:' || msg_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) AS u FROM clean)
SELECT msg_id, labels, u, CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.36 THEN 'validation' ELSE 'train' END AS split FROM s
