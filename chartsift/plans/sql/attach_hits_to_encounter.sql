SELECT x.studyid, x.pat_enc_csn_id, x.note_date, x.start_date, x.end_date,
       x.note_id AS note_id_x, y.note_id AS note_id_y, rule_id, hit_pos, capture, concept_term
FROM index_notes AS x
JOIN labelled_hits AS y
  ON y.dataset = 'index'
 AND x.studyid IS NOT DISTINCT FROM y.studyid
 AND x.pat_enc_csn_id IS NOT DISTINCT FROM y.pat_enc_csn_id
 AND x.note_date IS NOT DISTINCT FROM y.note_date
 AND x.start_date IS NOT DISTINCT FROM y.start_date
 AND x.end_date IS NOT DISTINCT FROM y.end_date
