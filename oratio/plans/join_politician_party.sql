-- Every politician with its party name, NULL when the party is NULL or unknown.
SELECT p.id AS politician_id, p.name AS speaker_name, p.party AS party_id, pa.name AS party_name FROM wh_politician p LEFT JOIN wh_party pa ON p.party = pa.id
