SELECT note_id, studyid, index_pat_enc_csn_id, pat_enc_csn_id, note_date, note_text, start_date, end_date
FROM current_notes JOIN flagged USING (studyid)
WHERE note_date BETWEEN start_date AND end_date AND pat_enc_csn_id IS DISTINCT FROM index_pat_enc_csn_id
