-- The four nearest incidents of each question by hashed term counts (brute force); questions
-- without a term get one row with an error.
WITH texts AS (
  SELECT 'question' AS source, question_id AS id, prompt AS text FROM kb_questions
  UNION ALL
  SELECT 'incident', doc_id, coalesce(incident, '') || ' ' || coalesce(incident_response_steps, '') FROM kb_incidents),
b AS (
  SELECT source, id, list_transform(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{Nd}]+'),
                                    lambda t: (('0x' || substr(md5(t), 1, 8))::BIGINT % 64)) AS buckets
  FROM texts),
v AS (SELECT source, id, list_transform(range(64), lambda i: len(list_filter(buckets, lambda x: x = i))::DOUBLE) AS vector FROM b),
n AS (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM v),
scored AS (
  SELECT q.id AS question_id, d.id AS doc_id,
         round(CASE WHEN d.norm = 0 THEN 0.0 ELSE list_dot_product(q.vector, d.vector) / (q.norm * d.norm) END, 9) AS cosine
  FROM n q, n d WHERE q.source = 'question' AND d.source = 'incident' AND q.norm > 0)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY cosine DESC, doc_id)::INTEGER AS rank,
       doc_id, cosine, NULL::VARCHAR AS error
FROM scored QUALIFY rank <= 4
UNION ALL
SELECT id, 0, NULL, NULL, 'embedding failed' FROM n WHERE source = 'question' AND norm = 0
