WITH cells AS (
    SELECT labels.concept_term,
           count(*) FILTER (has_label AND needed_care = 1) AS label_care,
           count(*) FILTER (has_label AND needed_care = 0) AS label_no_care,
           count(*) FILTER (has_label IS NULL AND needed_care = 1) AS other_care,
           count(*) FILTER (has_label IS NULL AND needed_care = 0) AS other_no_care
    FROM (SELECT DISTINCT concept_term FROM label_rules) AS labels
    LEFT JOIN (SELECT * FROM encounter_outcomes JOIN cohort ON member = pat_enc_csn_id) ON true
    LEFT JOIN (SELECT DISTINCT index_pat_enc_csn_id, concept_term, true AS has_label FROM model_rows) AS has
      ON index_pat_enc_csn_id = member AND has.concept_term = labels.concept_term
    GROUP BY ALL
)
SELECT *, ((label_care + 0.5) * (other_no_care + 0.5))::DOUBLE
          / ((label_no_care + 0.5) * (other_care + 0.5)) AS odds_ratio
FROM cells
