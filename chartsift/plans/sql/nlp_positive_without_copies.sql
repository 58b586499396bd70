CREATE OR REPLACE VIEW history_hits AS
SELECT * FROM cohort_history JOIN text_hits USING (text_id)
QUALIFY row_number() OVER (
    PARTITION BY studyid, index_pat_enc_csn_id, right(before_50, 30) || capture || left(after_50, 30)
    ORDER BY note_date NULLS LAST
) = 1;

SELECT * FROM positive_rows
