-- Score rows that no speech refers to.
SELECT n.id AS nrc_id, n.anger, n.disgust, n.fear, n.joy, n.sadness FROM wh_nrc_encoding n
WHERE n.id NOT IN (SELECT nrc_encoding FROM wh_speech WHERE nrc_encoding IS NOT NULL)
