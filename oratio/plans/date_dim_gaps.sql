-- Days between the first and last calendar date that no calendar row carries.
WITH b AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM wh_date_dim),
days AS (SELECT CAST(d AS DATE) AS missing_date FROM b, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d) WHERE lo IS NOT NULL)
SELECT missing_date FROM days WHERE missing_date NOT IN (SELECT date FROM wh_date_dim WHERE date IS NOT NULL)
