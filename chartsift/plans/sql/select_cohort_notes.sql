SELECT dataset, note_id, studyid, index_pat_enc_csn_id, pat_enc_csn_id, note_date, note_text, start_date, end_date
FROM notes
SEMI JOIN cohort ON member IS NOT DISTINCT FROM if(dataset = 'index', pat_enc_csn_id, index_pat_enc_csn_id)
