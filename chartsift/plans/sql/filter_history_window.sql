SELECT note_id, studyid, index_pat_enc_csn_id, pat_enc_csn_id, note_date, note_text, start_date, end_date
FROM historical_notes
WHERE note_date BETWEEN start_date AND end_date AND coalesce(pat_enc_csn_id <> index_pat_enc_csn_id, true)
