SELECT member AS pat_enc_csn_id,
       (SELECT coalesce(max(note_count), 0) FROM positive_rows WHERE pat_enc_csn_id = member) AS note_count,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'behav_sympt') AS n_behav_sympt,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'env_stress') AS n_env_stress,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'mh_referral') AS n_mh_referral,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'depression') AS n_depression,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'academic') AS n_academic,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'adhd') AS n_adhd,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'anger') AS n_anger,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'anxiety') AS n_anxiety,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'bully') AS n_bully,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'defiant') AS n_defiant,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'drug') AS n_drug,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'meds') AS n_meds,
       count(DISTINCT note_date) FILTER (lower(concept_term) = 'suicide') AS n_suicide
FROM cohort LEFT JOIN model_rows ON member = index_pat_enc_csn_id
WHERE member IS NOT NULL
GROUP BY member
