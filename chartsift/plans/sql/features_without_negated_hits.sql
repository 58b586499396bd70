CREATE OR REPLACE VIEW text_hits AS
SELECT text_id, concept_term, substr(text, start_offset + 1, width) AS capture,
       substr(text, greatest(start_offset - 40, 0) + 1, least(start_offset, 40)) AS before_40
FROM spans JOIN cleaned_texts USING (text_id) JOIN labelled_rules USING (rule_id)
WHERE NOT regexp_matches(lower(before_40), '(denies|no sign of|negative for|without)[^.]*$');

SELECT * FROM feature_rows
