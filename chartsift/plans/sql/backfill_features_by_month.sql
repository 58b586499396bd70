SELECT index_month, feature_rows.*
FROM feature_rows
JOIN (
    SELECT pat_enc_csn_id AS encounter, date_trunc('month', min(note_date))::DATE AS index_month
    FROM index_notes GROUP BY ALL
) ON pat_enc_csn_id IS NOT DISTINCT FROM encounter
