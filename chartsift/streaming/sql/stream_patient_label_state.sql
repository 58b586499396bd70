CREATE OR REPLACE VIEW raw_texts AS
SELECT DISTINCT text_id, note_text FROM messages;

SELECT studyid, concept_term, count(DISTINCT note_id) AS notes,
       min(note_date) AS first_date, max(note_date) AS last_date
FROM current_notes JOIN text_hits USING (text_id)
WHERE studyid IS NOT NULL AND concept_term IS NOT NULL
GROUP BY ALL
