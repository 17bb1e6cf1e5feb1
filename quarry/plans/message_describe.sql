-- count, distinct, most frequent value and its frequency of v1 and v2.
WITH long AS (
  SELECT 'v1' AS column_name, v1 AS value FROM sms_messages
  UNION ALL SELECT 'v2', v2 FROM sms_messages),
pv AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS r FROM pv),
st AS (SELECT column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS n_unique FROM pv GROUP BY ALL)
SELECT c.column_name, coalesce(st.count, 0)::BIGINT AS count, coalesce(st.n_unique, 0)::BIGINT AS n_unique,
       ranked.value AS top, ranked.n::BIGINT AS freq
FROM (VALUES ('v1'), ('v2')) c(column_name)
LEFT JOIN st USING (column_name) LEFT JOIN ranked ON ranked.column_name = c.column_name AND ranked.r = 1
