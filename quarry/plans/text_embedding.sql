-- Hashed term counts of questions and incident texts in 64 buckets.
WITH texts AS (
  SELECT 'question' AS source, question_id AS id, prompt AS text FROM kb_questions
  UNION ALL
  SELECT 'incident', doc_id, coalesce(incident, '') || ' ' || coalesce(incident_response_steps, '') FROM kb_incidents),
b AS (
  SELECT source, id, list_transform(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{Nd}]+'),
                                    lambda t: (('0x' || substr(md5(t), 1, 8))::BIGINT % 64)) AS buckets
  FROM texts)
SELECT source, id, list_transform(range(64), lambda i: len(list_filter(buckets, lambda x: x = i))::FLOAT) AS vector FROM b
