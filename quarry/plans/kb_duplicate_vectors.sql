-- Documents that share an identical vector.
WITH docs AS (
  SELECT doc_id, incident, incident_response_steps, embedded_response_description AS vector
  FROM kb_incidents
  WHERE embedded_response_description IS NOT NULL AND len(embedded_response_description) = 64
    AND list_bool_and(list_transform(embedded_response_description, lambda x: isfinite(x)))),
g AS (SELECT vector, min(doc_id) AS group_id, count(*)::BIGINT AS group_size FROM docs GROUP BY vector HAVING count(*) > 1)
SELECT d.doc_id, g.group_id, g.group_size FROM docs d JOIN g USING (vector)
