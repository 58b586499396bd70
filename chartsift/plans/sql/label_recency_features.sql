SELECT index_pat_enc_csn_id, concept_term,
       min(age)::INTEGER AS days_since_last, max(age)::INTEGER AS days_since_first,
       count(*) FILTER (age <= 30) AS dates_30, count(*) FILTER (age <= 90) AS dates_90,
       count(*) FILTER (age <= 180) AS dates_180, count(*) AS dates_365
FROM (SELECT *, enc_date - note_date AS age FROM model_rows JOIN encounters ON pat_enc_csn_id = index_pat_enc_csn_id)
WHERE age BETWEEN 1 AND 365
GROUP BY ALL
