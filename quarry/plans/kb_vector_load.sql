-- Documents with a usable 64-entry finite vector.
WITH docs AS (
  SELECT doc_id, incident, incident_response_steps, embedded_response_description AS vector
  FROM kb_incidents
  WHERE embedded_response_description IS NOT NULL AND len(embedded_response_description) = 64
    AND list_bool_and(list_transform(embedded_response_description, lambda x: isfinite(x))))
SELECT * FROM docs
