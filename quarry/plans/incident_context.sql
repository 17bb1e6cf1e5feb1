-- Each question's retrieved incidents joined into one context.
WITH docs AS (
  SELECT doc_id, incident, incident_response_steps, embedded_response_description AS vector
  FROM kb_incidents
  WHERE embedded_response_description IS NOT NULL AND len(embedded_response_description) = 64
    AND list_bool_and(list_transform(embedded_response_description, lambda x: isfinite(x)))),
qs AS (
  SELECT question_id, prompt_embedding AS vector FROM kb_questions
  WHERE prompt_embedding IS NOT NULL AND len(prompt_embedding) = 64
    AND list_bool_and(list_transform(prompt_embedding, lambda x: isfinite(x)))),
scored AS (
  SELECT q.question_id, d.doc_id,
    CASE WHEN sqrt(list_dot_product(q.vector::DOUBLE[], q.vector::DOUBLE[])) = 0
           OR sqrt(list_dot_product(d.vector::DOUBLE[], d.vector::DOUBLE[])) = 0 THEN 0.0
         ELSE list_dot_product(q.vector::DOUBLE[], d.vector::DOUBLE[])
              / (sqrt(list_dot_product(q.vector::DOUBLE[], q.vector::DOUBLE[]))
                 * sqrt(list_dot_product(d.vector::DOUBLE[], d.vector::DOUBLE[]))) END AS cosine
  FROM qs q, docs d),
topk AS (
  SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY cosine DESC, doc_id)::INTEGER AS rank,
         doc_id, cosine
  FROM scored QUALIFY rank <= 4),
lookup AS (
  SELECT t.question_id, t.rank, t.doc_id, k.incident, k.incident_response_steps
  FROM topk t JOIN kb_incidents k USING (doc_id)),
ctx AS (
  SELECT q.question_id,
    coalesce(string_agg('For the considered incident ' || coalesce(l.incident, '') ||
      ' it is recommended to do the following: ' || coalesce(l.incident_response_steps, ''), chr(10) ORDER BY l.rank) FILTER (WHERE l.rank IS NOT NULL), '') AS context,
    count(l.rank)::INTEGER AS n_hits
  FROM kb_questions q LEFT JOIN lookup l USING (question_id) GROUP BY q.question_id)
SELECT * FROM ctx
