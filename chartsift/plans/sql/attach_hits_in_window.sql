CREATE OR REPLACE VIEW raw_texts AS
SELECT DISTINCT text_id, note_text FROM messages;

SELECT index_pat_enc_csn_id, note_id, rule_id, hit_pos, studyid, note_date,
       (enc_date - note_date)::INTEGER AS days_before, capture, concept_term
FROM current_notes JOIN text_hits USING (text_id) JOIN flagged USING (studyid)
WHERE note_date BETWEEN start_date AND end_date
