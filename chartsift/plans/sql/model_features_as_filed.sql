CREATE OR REPLACE VIEW raw_texts AS
SELECT DISTINCT text_id, note_text FROM messages;

SELECT DISTINCT index_pat_enc_csn_id, note_date, concept_term
FROM flagged JOIN messages AS known USING (studyid) JOIN text_hits USING (text_id)
WHERE filed_at < enc_date AND NOT is_deleted AND concept_term IS NOT NULL
  AND note_date BETWEEN start_date AND end_date AND pat_enc_csn_id IS DISTINCT FROM index_pat_enc_csn_id
  AND NOT EXISTS (
      SELECT 1 FROM note_feed AS higher
      WHERE higher.note_id = known.note_id AND higher.revision > known.revision AND higher.filed_at < enc_date
  )
