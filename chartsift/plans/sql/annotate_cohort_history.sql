WITH listed AS (
    SELECT rule_id, string_agg(concept_term, ',' ORDER BY first_step) AS labels
    FROM (SELECT rule_id, concept_term, min(step) AS first_step FROM earned_labels GROUP BY ALL)
    GROUP BY ALL
)
SELECT index_pat_enc_csn_id, note_id, rule_id, capture, concept, term, coalesce(labels, '') AS all_labels,
       concept_term, count(*) AS occurrences
FROM history_hits LEFT JOIN listed USING (rule_id)
GROUP BY ALL
