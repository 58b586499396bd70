CREATE OR REPLACE VIEW raw_texts AS
SELECT DISTINCT text_id, note_text FROM messages;

SELECT note_id, revision, rule_id, hit_pos, studyid, pat_enc_csn_id, note_date, capture, concept_term
FROM messages JOIN text_hits USING (text_id)
WHERE NOT is_deleted AND concept_term IS NOT NULL
