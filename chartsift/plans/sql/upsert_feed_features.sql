CREATE OR REPLACE VIEW raw_texts AS
SELECT DISTINCT text_id, note_text FROM messages;

WITH states AS (
    SELECT * FROM (
        SELECT false AS is_after, * FROM messages WHERE filed_at < TIMESTAMP '2024-04-01'
        UNION ALL
        SELECT true, * FROM messages
    )
    QUALIFY revision = max(revision) OVER (PARTITION BY is_after, note_id) AND NOT is_deleted
),
mentions AS (SELECT * FROM states JOIN text_hits USING (text_id) WHERE concept_term IS NOT NULL)
SELECT index_pat_enc_csn_id, note_date, concept_term,
       CASE WHEN bool_and(is_after) THEN 'inserted' WHEN bool_or(is_after) THEN 'kept' ELSE 'deleted' END AS change_kind
FROM flagged JOIN mentions USING (studyid)
WHERE note_date BETWEEN start_date AND end_date AND pat_enc_csn_id IS DISTINCT FROM index_pat_enc_csn_id
  AND EXISTS (
      SELECT 1 FROM mentions AS own WHERE own.pat_enc_csn_id = index_pat_enc_csn_id AND own.is_after = mentions.is_after
  )
GROUP BY ALL
