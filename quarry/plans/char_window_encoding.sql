-- One-hot cell indices of each window over the spam character vocabulary.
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
vocab AS (
  SELECT ch AS char, (row_number() OVER (ORDER BY ch) - 1)::INTEGER AS idx
  FROM (SELECT DISTINCT unnest(c) AS ch FROM cps)),
windows AS (
  SELECT msg_id, pos::INTEGER AS pos, array_to_string(c[pos + 1:pos + 8], '') AS window, c[pos + 9] AS next_char
  FROM cps CROSS JOIN LATERAL (SELECT unnest(range(0, len(c) - 8)) AS pos) t
  WHERE len(c) > 8),
v AS (SELECT count(*) AS n FROM vocab),
cells AS (
  SELECT w.msg_id, w.pos, i, (i * v.n + vo.idx)::INTEGER AS cell
  FROM windows w CROSS JOIN LATERAL (SELECT unnest(range(0, 8)) AS i) r, v, vocab vo
  WHERE vo.char = regexp_extract_all(w.window, '(?s).')[i + 1])
SELECT w.msg_id, w.pos, (SELECT list(cell ORDER BY i) FROM cells c WHERE c.msg_id = w.msg_id AND c.pos = w.pos) AS x_idx,
       vy.idx AS y_idx
FROM windows w JOIN vocab vy ON vy.char = w.next_char
