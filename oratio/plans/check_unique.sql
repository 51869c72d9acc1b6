-- Values of primary and unique keys (with no NULL part) held by more than one row.
SELECT 'wh_party' AS table_name, 'id' AS key_columns, [CAST(id AS VARCHAR)] AS key_value, COUNT(*) AS occurrences FROM wh_party WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_party' AS table_name, 'name' AS key_columns, [CAST(name AS VARCHAR)] AS key_value, COUNT(*) AS occurrences FROM wh_party WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_politician' AS table_name, 'id' AS key_columns, [CAST(id AS VARCHAR)] AS key_value, COUNT(*) AS occurrences FROM wh_politician WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_politician' AS table_name, 'name,party' AS key_columns, [CAST(name AS VARCHAR), CAST(party AS VARCHAR)] AS key_value, COUNT(*) AS occurrences FROM wh_politician WHERE name IS NOT NULL AND party IS NOT NULL GROUP BY name, party HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_date_dim' AS table_name, 'id' AS key_columns, [CAST(id AS VARCHAR)] AS key_value, COUNT(*) AS occurrences FROM wh_date_dim WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_date_dim' AS table_name, 'date' AS key_columns, [CAST(date AS VARCHAR)] AS key_value, COUNT(*) AS occurrences FROM wh_date_dim WHERE date IS NOT NULL GROUP BY date HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_nrc_encoding' AS table_name, 'id' AS key_columns, [CAST(id AS VARCHAR)] AS key_value, COUNT(*) AS occurrences FROM wh_nrc_encoding WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_speech' AS table_name, 'id' AS key_columns, [CAST(id AS VARCHAR)] AS key_value, COUNT(*) AS occurrences FROM wh_speech WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
