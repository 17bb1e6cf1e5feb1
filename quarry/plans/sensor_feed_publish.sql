-- Every reading as a JSON message of ten strings on both raw topics, offsets in reading_id order.
SELECT t.topic, (row_number() OVER (PARTITION BY t.topic ORDER BY r.reading_id) - 1)::BIGINT AS offset,
       json_object('ph', coalesce(ph, ''), 'Hardness', coalesce(Hardness, ''), 'Solids', coalesce(Solids, ''), 'Chloramines', coalesce(Chloramines, ''), 'Sulfate', coalesce(Sulfate, ''), 'Conductivity', coalesce(Conductivity, ''), 'Organic_carbon', coalesce(Organic_carbon, ''), 'Trihalomethanes', coalesce(Trihalomethanes, ''), 'Turbidity', coalesce(Turbidity, ''), 'Potability', coalesce(Potability, ''))::VARCHAR AS value
FROM water_readings r, (VALUES ('water-raw'), ('water-mirror')) t(topic)
