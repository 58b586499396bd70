CREATE OR REPLACE VIEW earned_labels AS
SELECT rule_id, step, concept_term FROM rule_list JOIN label_rules ON field = 'term' AND contains(term, keyword);

SELECT * FROM feature_rows
