SELECT note_id, flagged.studyid, pat_enc_csn_id, note_date, note_text, start_date, end_date
FROM current_notes JOIN flagged ON pat_enc_csn_id = index_pat_enc_csn_id
