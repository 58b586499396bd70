CREATE OR REPLACE VIEW cohort_history AS
SELECT *, coalesce(pat_enc_csn_id = index_pat_enc_csn_id, false) AS is_own
FROM notes SEMI JOIN cohort ON index_pat_enc_csn_id IS NOT DISTINCT FROM member
WHERE dataset = 'historical' AND note_date BETWEEN start_date AND end_date;

SELECT * FROM feature_rows
