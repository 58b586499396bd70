SELECT rule_id, r.concept, r.term, r.concept_term,
       count(*) FILTER (dataset = 'index') AS index_hits, count(*) FILTER (dataset = 'historical') AS historical_hits,
       count(DISTINCT note_id) AS notes, count(DISTINCT studyid) AS patients
FROM labelled_rules AS r LEFT JOIN note_hits USING (rule_id)
GROUP BY ALL
