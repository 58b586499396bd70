WITH found AS (SELECT *, start_offset + width AS end_offset FROM spans JOIN labelled_rules USING (rule_id))
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, a.concept_term AS label_a, b.concept_term AS label_b,
       count(*) AS hit_pairs,
       count(*) FILTER (a.start_offset = b.start_offset AND a.end_offset = b.end_offset) AS same_spans
FROM notes JOIN found AS a USING (text_id) JOIN found AS b USING (text_id)
WHERE a.rule_id < b.rule_id AND a.start_offset < b.end_offset AND b.start_offset < a.end_offset
GROUP BY ALL
