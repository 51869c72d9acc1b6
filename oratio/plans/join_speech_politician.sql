-- Each speech with its speaker row.
SELECT s.id AS speech_id, p.id AS speaker_id, p.name AS speaker_name, p.party AS party_id FROM wh_speech s JOIN wh_politician p ON s.speaker = p.id
