-- Exported readings imputed by u(reading_id:field, '0') and filtered to pH below 7.
WITH filled AS (SELECT reading_id, CASE WHEN ph IS NULL OR regexp_full_match(ph, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ((0.0 + (('0x' || substr(md5('0:' || reading_id::VARCHAR || ':ph'), 1, 8))::BIGINT / 4294967296.0) * 14.0)::VARCHAR)::DECIMAL(38,14)::VARCHAR ELSE ph END AS ph, CASE WHEN Hardness IS NULL OR regexp_full_match(Hardness, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ((100.0 + (('0x' || substr(md5('0:' || reading_id::VARCHAR || ':Hardness'), 1, 8))::BIGINT / 4294967296.0) * 200.0)::VARCHAR)::DECIMAL(38,14)::VARCHAR ELSE Hardness END AS Hardness, CASE WHEN Solids IS NULL OR regexp_full_match(Solids, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ((10000.0 + (('0x' || substr(md5('0:' || reading_id::VARCHAR || ':Solids'), 1, 8))::BIGINT / 4294967296.0) * 20000.0)::VARCHAR)::DECIMAL(38,14)::VARCHAR ELSE Solids END AS Solids, CASE WHEN Chloramines IS NULL OR regexp_full_match(Chloramines, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ((2.0 + (('0x' || substr(md5('0:' || reading_id::VARCHAR || ':Chloramines'), 1, 8))::BIGINT / 4294967296.0) * 8.0)::VARCHAR)::DECIMAL(38,14)::VARCHAR ELSE Chloramines END AS Chloramines, CASE WHEN Sulfate IS NULL OR regexp_full_match(Sulfate, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ((200.0 + (('0x' || substr(md5('0:' || reading_id::VARCHAR || ':Sulfate'), 1, 8))::BIGINT / 4294967296.0) * 200.0)::VARCHAR)::DECIMAL(38,14)::VARCHAR ELSE Sulfate END AS Sulfate, CASE WHEN Conductivity IS NULL OR regexp_full_match(Conductivity, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ((200.0 + (('0x' || substr(md5('0:' || reading_id::VARCHAR || ':Conductivity'), 1, 8))::BIGINT / 4294967296.0) * 400.0)::VARCHAR)::DECIMAL(38,14)::VARCHAR ELSE Conductivity END AS Conductivity, CASE WHEN Organic_carbon IS NULL OR regexp_full_match(Organic_carbon, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ((10.0 + (('0x' || substr(md5('0:' || reading_id::VARCHAR || ':Organic_carbon'), 1, 8))::BIGINT / 4294967296.0) * 10.0)::VARCHAR)::DECIMAL(38,14)::VARCHAR ELSE Organic_carbon END AS Organic_carbon, CASE WHEN Trihalomethanes IS NULL OR regexp_full_match(Trihalomethanes, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ((30.0 + (('0x' || substr(md5('0:' || reading_id::VARCHAR || ':Trihalomethanes'), 1, 8))::BIGINT / 4294967296.0) * 70.0)::VARCHAR)::DECIMAL(38,14)::VARCHAR ELSE Trihalomethanes END AS Trihalomethanes, CASE WHEN Turbidity IS NULL OR regexp_full_match(Turbidity, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ((2.0 + (('0x' || substr(md5('0:' || reading_id::VARCHAR || ':Turbidity'), 1, 8))::BIGINT / 4294967296.0) * 3.0)::VARCHAR)::DECIMAL(38,14)::VARCHAR ELSE Turbidity END AS Turbidity, CASE WHEN Potability IS NULL OR regexp_full_match(Potability, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ((0.0 + (('0x' || substr(md5('0:' || reading_id::VARCHAR || ':Potability'), 1, 8))::BIGINT / 4294967296.0) * 1.0)::VARCHAR)::DECIMAL(38,14)::VARCHAR ELSE Potability END AS Potability FROM water_readings)
SELECT * FROM filled WHERE (CASE WHEN regexp_full_match(regexp_replace(ph, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(ph, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(ph, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) < 7
