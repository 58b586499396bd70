CREATE OR REPLACE VIEW rule_list AS
SELECT line_no AS rule_id, concept, term, pattern FROM vetted_lines WHERE status = 'accepted';

SELECT DISTINCT note_id, rule_id AS line_no, hit_pos, capture, concept, term,
       if(pattern IN (SELECT pattern FROM regex_rules), 'reused', 'searched') AS origin
FROM note_hits JOIN rule_list USING (rule_id, concept, term)
WHERE dataset = 'index'
