CREATE OR REPLACE VIEW raw_texts AS
SELECT DISTINCT text_id, note_text FROM messages;

SELECT period_start, concept_term, period_start + 27 AS period_end, count(DISTINCT note_id) AS notes
FROM (
    SELECT note_id, concept_term, date_trunc('week', note_date)::DATE - unnest([0, 7, 14, 21]) AS period_start
    FROM messages JOIN text_hits USING (text_id)
    WHERE revision = 1 AND NOT is_deleted AND note_date IS NOT NULL AND concept_term IS NOT NULL
)
GROUP BY ALL
