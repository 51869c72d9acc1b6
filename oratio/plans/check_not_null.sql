-- One row per row and required column that is NULL.
SELECT 'wh_party' AS table_name, 'id' AS column_name, id AS row_id FROM wh_party WHERE id IS NULL
UNION ALL
SELECT 'wh_party' AS table_name, 'name' AS column_name, id AS row_id FROM wh_party WHERE name IS NULL
UNION ALL
SELECT 'wh_politician' AS table_name, 'id' AS column_name, id AS row_id FROM wh_politician WHERE id IS NULL
UNION ALL
SELECT 'wh_politician' AS table_name, 'name' AS column_name, id AS row_id FROM wh_politician WHERE name IS NULL
UNION ALL
SELECT 'wh_date_dim' AS table_name, 'id' AS column_name, id AS row_id FROM wh_date_dim WHERE id IS NULL
UNION ALL
SELECT 'wh_date_dim' AS table_name, 'date' AS column_name, id AS row_id FROM wh_date_dim WHERE date IS NULL
UNION ALL
SELECT 'wh_date_dim' AS table_name, 'day' AS column_name, id AS row_id FROM wh_date_dim WHERE day IS NULL
UNION ALL
SELECT 'wh_date_dim' AS table_name, 'month' AS column_name, id AS row_id FROM wh_date_dim WHERE month IS NULL
UNION ALL
SELECT 'wh_date_dim' AS table_name, 'year' AS column_name, id AS row_id FROM wh_date_dim WHERE year IS NULL
UNION ALL
SELECT 'wh_nrc_encoding' AS table_name, 'id' AS column_name, id AS row_id FROM wh_nrc_encoding WHERE id IS NULL
UNION ALL
SELECT 'wh_nrc_encoding' AS table_name, 'anger' AS column_name, id AS row_id FROM wh_nrc_encoding WHERE anger IS NULL
UNION ALL
SELECT 'wh_nrc_encoding' AS table_name, 'disgust' AS column_name, id AS row_id FROM wh_nrc_encoding WHERE disgust IS NULL
UNION ALL
SELECT 'wh_nrc_encoding' AS table_name, 'fear' AS column_name, id AS row_id FROM wh_nrc_encoding WHERE fear IS NULL
UNION ALL
SELECT 'wh_nrc_encoding' AS table_name, 'joy' AS column_name, id AS row_id FROM wh_nrc_encoding WHERE joy IS NULL
UNION ALL
SELECT 'wh_nrc_encoding' AS table_name, 'sadness' AS column_name, id AS row_id FROM wh_nrc_encoding WHERE sadness IS NULL
UNION ALL
SELECT 'wh_speech' AS table_name, 'id' AS column_name, id AS row_id FROM wh_speech WHERE id IS NULL
