WITH checked AS (
    SELECT table_name, pat_enc_csn_id,
           pat_enc_csn_id IS NULL AS null_id,
           table_name <> 'nlp_positive' AND note_date IS NULL AS null_date,
           length(concept_term) > 50 AS label_too_long,
           length(text_string) > 250 AS text_too_long,
           table_name = 'nlp_positive' AND parents > 1 AS repeated_id,
           pat_enc_csn_id IS NOT NULL AND parents IS NULL AS no_parent
    FROM feature_rows
    LEFT JOIN (SELECT pat_enc_csn_id, count(*) AS parents FROM positive_rows GROUP BY ALL) USING (pat_enc_csn_id)
)
SELECT table_name, pat_enc_csn_id, violation, count(*) AS bad_rows
FROM checked UNPIVOT (fails FOR violation IN (COLUMNS(* EXCLUDE (table_name, pat_enc_csn_id))))
WHERE fails
GROUP BY ALL
