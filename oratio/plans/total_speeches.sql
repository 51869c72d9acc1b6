-- Number of warehouse speeches: rows with a non-NULL id, repeated rows included.
SELECT COUNT(id) AS total_speeches
FROM wh_speech
