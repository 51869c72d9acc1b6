-- Violation count of every declared key, NOT NULL and reference constraint.
WITH r AS (
SELECT 'unique' AS "check", 'wh_party' AS table_name, 'id' AS column_names, (SELECT COUNT(*) FROM (SELECT 1 FROM wh_party WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS "check", 'wh_party' AS table_name, 'name' AS column_names, (SELECT COUNT(*) FROM (SELECT 1 FROM wh_party WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS "check", 'wh_politician' AS table_name, 'id' AS column_names, (SELECT COUNT(*) FROM (SELECT 1 FROM wh_politician WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS "check", 'wh_politician' AS table_name, 'name,party' AS column_names, (SELECT COUNT(*) FROM (SELECT 1 FROM wh_politician WHERE name IS NOT NULL AND party IS NOT NULL GROUP BY name, party HAVING COUNT(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS "check", 'wh_date_dim' AS table_name, 'id' AS column_names, (SELECT COUNT(*) FROM (SELECT 1 FROM wh_date_dim WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS "check", 'wh_date_dim' AS table_name, 'date' AS column_names, (SELECT COUNT(*) FROM (SELECT 1 FROM wh_date_dim WHERE date IS NOT NULL GROUP BY date HAVING COUNT(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS "check", 'wh_nrc_encoding' AS table_name, 'id' AS column_names, (SELECT COUNT(*) FROM (SELECT 1 FROM wh_nrc_encoding WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS "check", 'wh_speech' AS table_name, 'id' AS column_names, (SELECT COUNT(*) FROM (SELECT 1 FROM wh_speech WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS violations
UNION ALL
SELECT 'not_null', 'wh_party', 'id', (SELECT COUNT(*) FROM wh_party WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'wh_party', 'name', (SELECT COUNT(*) FROM wh_party WHERE name IS NULL)
UNION ALL
SELECT 'not_null', 'wh_politician', 'id', (SELECT COUNT(*) FROM wh_politician WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'wh_politician', 'name', (SELECT COUNT(*) FROM wh_politician WHERE name IS NULL)
UNION ALL
SELECT 'not_null', 'wh_date_dim', 'id', (SELECT COUNT(*) FROM wh_date_dim WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'wh_date_dim', 'date', (SELECT COUNT(*) FROM wh_date_dim WHERE date IS NULL)
UNION ALL
SELECT 'not_null', 'wh_date_dim', 'day', (SELECT COUNT(*) FROM wh_date_dim WHERE day IS NULL)
UNION ALL
SELECT 'not_null', 'wh_date_dim', 'month', (SELECT COUNT(*) FROM wh_date_dim WHERE month IS NULL)
UNION ALL
SELECT 'not_null', 'wh_date_dim', 'year', (SELECT COUNT(*) FROM wh_date_dim WHERE year IS NULL)
UNION ALL
SELECT 'not_null', 'wh_nrc_encoding', 'id', (SELECT COUNT(*) FROM wh_nrc_encoding WHERE id IS NULL)
UNION ALL
SELECT 'not_null', 'wh_nrc_encoding', 'anger', (SELECT COUNT(*) FROM wh_nrc_encoding WHERE anger IS NULL)
UNION ALL
SELECT 'not_null', 'wh_nrc_encoding', 'disgust', (SELECT COUNT(*) FROM wh_nrc_encoding WHERE disgust IS NULL)
UNION ALL
SELECT 'not_null', 'wh_nrc_encoding', 'fear', (SELECT COUNT(*) FROM wh_nrc_encoding WHERE fear IS NULL)
UNION ALL
SELECT 'not_null', 'wh_nrc_encoding', 'joy', (SELECT COUNT(*) FROM wh_nrc_encoding WHERE joy IS NULL)
UNION ALL
SELECT 'not_null', 'wh_nrc_encoding', 'sadness', (SELECT COUNT(*) FROM wh_nrc_encoding WHERE sadness IS NULL)
UNION ALL
SELECT 'not_null', 'wh_speech', 'id', (SELECT COUNT(*) FROM wh_speech WHERE id IS NULL)
UNION ALL
SELECT 'foreign_key', 'wh_politician', 'party', (SELECT COUNT(*) FROM wh_politician WHERE party IS NOT NULL AND party NOT IN (SELECT id FROM wh_party WHERE id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'wh_speech', 'speaker', (SELECT COUNT(*) FROM wh_speech WHERE speaker IS NOT NULL AND speaker NOT IN (SELECT id FROM wh_politician WHERE id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'wh_speech', 'speech_date', (SELECT COUNT(*) FROM wh_speech WHERE speech_date IS NOT NULL AND speech_date NOT IN (SELECT id FROM wh_date_dim WHERE id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'wh_speech', 'nrc_encoding', (SELECT COUNT(*) FROM wh_speech WHERE nrc_encoding IS NOT NULL AND nrc_encoding NOT IN (SELECT id FROM wh_nrc_encoding WHERE id IS NOT NULL))
)
SELECT "check", table_name, column_names, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
