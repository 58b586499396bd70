WITH counted AS (
    SELECT index_pat_enc_csn_id, note_date
    FROM history_hits JOIN encounters USING (pat_enc_csn_id)
    WHERE NOT is_own AND note_date BETWEEN start_date AND end_date AND lower(trim(department, ' ')) = 'primary_care'
)
SELECT member AS pat_enc_csn_id, count(DISTINCT note_date) AS note_count
FROM cohort LEFT JOIN counted ON member = index_pat_enc_csn_id
WHERE member IS NOT NULL
GROUP BY ALL
