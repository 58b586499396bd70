SELECT index_pat_enc_csn_id, note_id, count(DISTINCT revision) AS late_revisions,
       min(filed_at::DATE - enc_date)::INTEGER AS days_late
FROM flagged JOIN note_feed USING (studyid)
WHERE note_date BETWEEN start_date AND end_date AND filed_at >= enc_date
  AND pat_enc_csn_id IS DISTINCT FROM index_pat_enc_csn_id
GROUP BY ALL
