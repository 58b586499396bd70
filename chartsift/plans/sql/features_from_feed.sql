CREATE OR REPLACE VIEW notes AS
SELECT 'index' AS dataset, current_notes.*
FROM current_notes JOIN flagged ON pat_enc_csn_id = index_pat_enc_csn_id
UNION ALL BY NAME
SELECT 'historical' AS dataset, current_notes.*, index_pat_enc_csn_id
FROM current_notes JOIN flagged USING (studyid)
WHERE note_date BETWEEN start_date AND end_date AND pat_enc_csn_id IS DISTINCT FROM index_pat_enc_csn_id;

SELECT * FROM feature_rows
