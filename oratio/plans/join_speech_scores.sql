-- Each speech with its stored score vector.
SELECT s.id AS speech_id, s.speaker AS speaker_id, n.anger, n.disgust, n.fear, n.joy, n.sadness FROM wh_speech s JOIN wh_nrc_encoding n ON s.nrc_encoding = n.id
