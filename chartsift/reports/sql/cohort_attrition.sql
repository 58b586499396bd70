WITH stages (stage_no, stage, encounters) AS (
    SELECT 1, 'has_notes', count(DISTINCT pat_enc_csn_id) FROM index_notes
    UNION ALL SELECT 2, 'has_text', count(DISTINCT pat_enc_csn_id)
    FROM notes JOIN cleaned_texts USING (text_id) WHERE dataset = 'index' AND text <> ''
    UNION ALL SELECT 3, 'has_hit', count(DISTINCT pat_enc_csn_id) FROM note_hits WHERE dataset = 'index'
    UNION ALL SELECT 4, 'in_cohort', count(member) FROM cohort
    UNION ALL SELECT 5, 'has_history', count(DISTINCT index_pat_enc_csn_id) FROM cohort_history
    UNION ALL SELECT 6, 'has_history_hit', count(DISTINCT index_pat_enc_csn_id) FROM history_hits
    UNION ALL SELECT 7, 'has_model_row', count(DISTINCT index_pat_enc_csn_id) FROM model_rows
)
SELECT *, coalesce(lag(encounters) OVER (ORDER BY stage_no) - encounters, 0) AS lost FROM stages
