CREATE OR REPLACE VIEW labelled_rules AS
SELECT DISTINCT rule_id, concept, term, pattern, concept_term FROM rule_list LEFT JOIN earned_labels USING (rule_id);

SELECT * FROM feature_rows
