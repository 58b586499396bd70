SELECT pat_enc_csn_id, concept_term,
       CASE WHEN bool_and(at_index) THEN 'new'
            WHEN bool_or(at_index) THEN 'continuing'
            ELSE 'history_only' END AS status,
       count(DISTINCT note_date) AS history_dates, min(note_date) AS first_history_date
FROM (
    SELECT pat_enc_csn_id, NULL AS note_date, concept_term, true AS at_index FROM index_rows
    UNION ALL
    SELECT *, false FROM model_rows
)
WHERE pat_enc_csn_id IS NOT NULL
GROUP BY ALL
