SELECT note_id, studyid, pat_enc_csn_id, note_date, rule_id, hit_pos, concept, term, capture
FROM note_hits WHERE dataset = 'index'
