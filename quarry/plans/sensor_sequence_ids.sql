-- Dense string ids in reading_id order.
SELECT reading_id, (row_number() OVER (ORDER BY reading_id) - 1)::VARCHAR AS water_dataID FROM water_readings
