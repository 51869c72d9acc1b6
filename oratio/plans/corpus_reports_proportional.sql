-- The twelve reports of the typed corpus as if loaded under the proportional profile, ranked from 1 per report.
WITH base AS (
  SELECT row_id, Speaker_name AS speaker_name, Speaker_party_name AS party_name, CAST(Date AS DATE) AS speech_date, Text AS text,
    anger AS raw_anger,
    disgust AS raw_disgust,
    fear AS raw_fear,
    joy AS raw_joy,
    sadness AS raw_sadness,
    CASE WHEN (anger IS NOT NULL AND NOT isnan(anger)) THEN anger ELSE 0.0 END + CASE WHEN (disgust IS NOT NULL AND NOT isnan(disgust)) THEN disgust ELSE 0.0 END + CASE WHEN (fear IS NOT NULL AND NOT isnan(fear)) THEN fear ELSE 0.0 END + CASE WHEN (joy IS NOT NULL AND NOT isnan(joy)) THEN joy ELSE 0.0 END + CASE WHEN (sadness IS NOT NULL AND NOT isnan(sadness)) THEN sadness ELSE 0.0 END AS total,
    (CASE WHEN (anger IS NOT NULL AND NOT isnan(anger)) THEN 0 ELSE 1 END + CASE WHEN (disgust IS NOT NULL AND NOT isnan(disgust)) THEN 0 ELSE 1 END + CASE WHEN (fear IS NOT NULL AND NOT isnan(fear)) THEN 0 ELSE 1 END + CASE WHEN (joy IS NOT NULL AND NOT isnan(joy)) THEN 0 ELSE 1 END + CASE WHEN (sadness IS NOT NULL AND NOT isnan(sadness)) THEN 0 ELSE 1 END) AS missing_scores
  FROM speeches_typed
),
classified AS (
  SELECT row_id, speaker_name, party_name, speech_date, text, total, missing_scores,
    CASE WHEN total = 0 THEN 0.0 WHEN (raw_anger IS NOT NULL AND NOT isnan(raw_anger)) THEN raw_anger / total ELSE CAST('NaN' AS DOUBLE) END AS anger,
    CASE WHEN total = 0 THEN 0.0 WHEN (raw_disgust IS NOT NULL AND NOT isnan(raw_disgust)) THEN raw_disgust / total ELSE CAST('NaN' AS DOUBLE) END AS disgust,
    CASE WHEN total = 0 THEN 0.0 WHEN (raw_fear IS NOT NULL AND NOT isnan(raw_fear)) THEN raw_fear / total ELSE CAST('NaN' AS DOUBLE) END AS fear,
    CASE WHEN total = 0 THEN 0.0 WHEN (raw_joy IS NOT NULL AND NOT isnan(raw_joy)) THEN raw_joy / total ELSE CAST('NaN' AS DOUBLE) END AS joy,
    CASE WHEN total = 0 THEN 0.0 WHEN (raw_sadness IS NOT NULL AND NOT isnan(raw_sadness)) THEN raw_sadness / total ELSE CAST('NaN' AS DOUBLE) END AS sadness,
    CASE WHEN speaker_name IS NULL OR party_name IS NULL OR speech_date IS NULL THEN 'missing_field'
         WHEN speech_date < DATE '2000-01-01' OR speech_date > DATE '2025-12-31' THEN 'outside_calendar' END AS reject_reason
  FROM base
),
accepted AS (
  SELECT row_id, speaker_name, party_name, speech_date, text, CAST(anger AS FLOAT) AS anger, CAST(disgust AS FLOAT) AS disgust, CAST(fear AS FLOAT) AS fear, CAST(joy AS FLOAT) AS joy, CAST(sadness AS FLOAT) AS sadness
  FROM classified WHERE reject_reason IS NULL
),
acc AS (SELECT *, 1 AS acc_scored FROM accepted),
groups AS (
  SELECT speaker_name, party_name, COUNT(*) AS speech_count, COUNT(acc_scored) AS scored, AVG(CAST(anger AS DOUBLE)) AS average_anger, AVG(CAST(disgust AS DOUBLE)) AS average_disgust, AVG(CAST(fear AS DOUBLE)) AS average_fear, AVG(CAST(joy AS DOUBLE)) AS average_joy, AVG(CAST(sadness AS DOUBLE)) AS average_sadness
  FROM acc GROUP BY speaker_name, party_name
),
ranked AS (
  SELECT 'top_speakers_by_count' AS report, ROW_NUMBER() OVER (ORDER BY speech_count DESC, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST) AS rank, speaker_name, party_name, CAST(speech_count AS DOUBLE) AS value FROM groups
  UNION ALL
  SELECT 'highest_anger', ROW_NUMBER() OVER (ORDER BY average_anger DESC NULLS FIRST, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST), speaker_name, party_name, average_anger FROM groups
  UNION ALL
  SELECT 'lowest_anger', ROW_NUMBER() OVER (ORDER BY average_anger ASC NULLS LAST, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST), speaker_name, party_name, average_anger FROM groups
  UNION ALL
  SELECT 'highest_disgust', ROW_NUMBER() OVER (ORDER BY average_disgust DESC NULLS FIRST, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST), speaker_name, party_name, average_disgust FROM groups
  UNION ALL
  SELECT 'lowest_disgust', ROW_NUMBER() OVER (ORDER BY average_disgust ASC NULLS LAST, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST), speaker_name, party_name, average_disgust FROM groups
  UNION ALL
  SELECT 'highest_fear', ROW_NUMBER() OVER (ORDER BY average_fear DESC NULLS FIRST, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST), speaker_name, party_name, average_fear FROM groups
  UNION ALL
  SELECT 'lowest_fear', ROW_NUMBER() OVER (ORDER BY average_fear ASC NULLS LAST, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST), speaker_name, party_name, average_fear FROM groups
  UNION ALL
  SELECT 'highest_joy', ROW_NUMBER() OVER (ORDER BY average_joy DESC NULLS FIRST, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST), speaker_name, party_name, average_joy FROM groups
  UNION ALL
  SELECT 'lowest_joy', ROW_NUMBER() OVER (ORDER BY average_joy ASC NULLS LAST, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST), speaker_name, party_name, average_joy FROM groups
  UNION ALL
  SELECT 'highest_sadness', ROW_NUMBER() OVER (ORDER BY average_sadness DESC NULLS FIRST, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST), speaker_name, party_name, average_sadness FROM groups
  UNION ALL
  SELECT 'lowest_sadness', ROW_NUMBER() OVER (ORDER BY average_sadness ASC NULLS LAST, speaker_name ASC NULLS LAST, party_name ASC NULLS LAST), speaker_name, party_name, average_sadness FROM groups
)
SELECT 'total_speeches' AS report, 1 AS rank, CAST(NULL AS VARCHAR) AS speaker_name, CAST(NULL AS VARCHAR) AS party_name, CAST((SELECT COUNT(*) FROM acc) AS DOUBLE) AS value
UNION ALL
SELECT report, rank, speaker_name, party_name, value FROM ranked WHERE rank <= 10
