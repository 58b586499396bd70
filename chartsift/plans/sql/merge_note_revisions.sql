SELECT note_id, revision, studyid, pat_enc_csn_id, note_date, note_text FROM current_notes
