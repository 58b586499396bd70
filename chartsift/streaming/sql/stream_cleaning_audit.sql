CREATE OR REPLACE VIEW raw_texts AS
SELECT DISTINCT text_id, note_text FROM messages;

SELECT filed_at::DATE AS filed_day, cleaning_rules.step, count(*) AS messages, count(firings.step) AS fired
FROM messages AS m
JOIN cleaning_rules ON NOT is_deleted
LEFT JOIN firings ON firings.text_id = m.text_id AND firings.step = cleaning_rules.step
GROUP BY ALL
