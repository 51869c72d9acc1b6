-- References whose non-NULL value matches no parent id.
SELECT 'wh_politician' AS child_table, 'party' AS child_column, c.id AS child_id, c.party AS missing_value FROM wh_politician c WHERE c.party IS NOT NULL AND c.party NOT IN (SELECT id FROM wh_party WHERE id IS NOT NULL)
UNION ALL
SELECT 'wh_speech' AS child_table, 'speaker' AS child_column, c.id AS child_id, c.speaker AS missing_value FROM wh_speech c WHERE c.speaker IS NOT NULL AND c.speaker NOT IN (SELECT id FROM wh_politician WHERE id IS NOT NULL)
UNION ALL
SELECT 'wh_speech' AS child_table, 'speech_date' AS child_column, c.id AS child_id, c.speech_date AS missing_value FROM wh_speech c WHERE c.speech_date IS NOT NULL AND c.speech_date NOT IN (SELECT id FROM wh_date_dim WHERE id IS NOT NULL)
UNION ALL
SELECT 'wh_speech' AS child_table, 'nrc_encoding' AS child_column, c.id AS child_id, c.nrc_encoding AS missing_value FROM wh_speech c WHERE c.nrc_encoding IS NOT NULL AND c.nrc_encoding NOT IN (SELECT id FROM wh_nrc_encoding WHERE id IS NOT NULL)
