WITH index_support AS (
    SELECT DISTINCT rule_id, pat_enc_csn_id AS member, note_date, concept_term, capture
    FROM labelled_hits WHERE dataset = 'index'
),
model_support AS (SELECT DISTINCT rule_id, index_pat_enc_csn_id, note_date, concept_term FROM model_hits)
SELECT rule_id,
       (SELECT count(*) FROM cohort) - (
           SELECT count(DISTINCT [member]) FROM index_support WHERE rule_id <> removed.rule_id
       ) AS cohort_lost,
       (SELECT count(*) FROM index_rows) - (
           SELECT count(DISTINCT (member, note_date, concept_term, capture))
           FROM index_support WHERE rule_id <> removed.rule_id
       ) AS index_rows_lost,
       (SELECT count(*) FROM model_rows) - (
           SELECT count(DISTINCT (index_pat_enc_csn_id, note_date, concept_term))
           FROM model_support
           WHERE rule_id <> removed.rule_id AND EXISTS (
               SELECT 1 FROM index_support
               WHERE rule_id <> removed.rule_id AND member IS NOT DISTINCT FROM index_pat_enc_csn_id
           )
       ) AS model_rows_lost
FROM rule_list AS removed
