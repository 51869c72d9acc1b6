-- Scored speech count and the five mean scores of every calendar month of the speech day.
SELECT d.year, d.month, COUNT(*) AS scored_speeches,
       AVG(CAST(n.anger AS DOUBLE)) AS average_anger,
       AVG(CAST(n.disgust AS DOUBLE)) AS average_disgust,
       AVG(CAST(n.fear AS DOUBLE)) AS average_fear,
       AVG(CAST(n.joy AS DOUBLE)) AS average_joy,
       AVG(CAST(n.sadness AS DOUBLE)) AS average_sadness
FROM wh_speech s
JOIN wh_date_dim d ON s.speech_date = d.id
JOIN wh_nrc_encoding n ON s.nrc_encoding = n.id
GROUP BY d.year, d.month
