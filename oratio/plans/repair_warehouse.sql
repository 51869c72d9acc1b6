-- Every speech once, after parties, speakers and days that occur twice were merged and broken references emptied.
WITH parties AS (SELECT id, MIN(id) OVER (PARTITION BY name) AS kept FROM wh_party),
named AS (
  SELECT p.id, p.name, parties.kept AS party
  FROM wh_politician p LEFT JOIN parties ON p.party = parties.id WHERE p.name IS NOT NULL
),
speakers AS (SELECT id, CASE WHEN party IS NULL THEN id ELSE MIN(id) OVER (PARTITION BY name, party) END AS kept FROM named),
days AS (SELECT id, MIN(id) OVER (PARTITION BY date) AS kept FROM wh_date_dim),
scores AS (
  SELECT id,
    CASE WHEN anger IS NULL OR CAST(anger AS VARCHAR) = 'nan' THEN 0 ELSE anger END AS anger,
    CASE WHEN disgust IS NULL OR CAST(disgust AS VARCHAR) = 'nan' THEN 0 ELSE disgust END AS disgust,
    CASE WHEN fear IS NULL OR CAST(fear AS VARCHAR) = 'nan' THEN 0 ELSE fear END AS fear,
    CASE WHEN joy IS NULL OR CAST(joy AS VARCHAR) = 'nan' THEN 0 ELSE joy END AS joy,
    CASE WHEN sadness IS NULL OR CAST(sadness AS VARCHAR) = 'nan' THEN 0 ELSE sadness END AS sadness
  FROM wh_nrc_encoding
)
SELECT s.id, speakers.kept AS speaker, days.kept AS speech_date, s.text, scores.id AS nrc_encoding,
  scores.anger, scores.disgust, scores.fear, scores.joy, scores.sadness
FROM (SELECT DISTINCT * FROM wh_speech) s
LEFT JOIN speakers ON s.speaker = speakers.id
LEFT JOIN days ON s.speech_date = days.id
LEFT JOIN scores ON s.nrc_encoding = scores.id
