SELECT CASE grouping(clinic, enc_month) WHEN 0 THEN 'clinic_month' WHEN 1 THEN 'clinic' ELSE 'total' END AS grain,
       clinic, enc_month, count(*) AS encounters, count(member) AS in_cohort, count(member) / count(*) AS cohort_rate
FROM (
    SELECT lower(trim(clinic, ' ')) AS clinic, date_trunc('month', enc_date)::DATE AS enc_month, member
    FROM flagged LEFT JOIN cohort ON member = index_pat_enc_csn_id
)
GROUP BY ROLLUP (clinic, enc_month)
HAVING count(*) > 0
