SELECT index_pat_enc_csn_id, note_date, concept_term,
       count(DISTINCT note_id) OVER feature AS notes, count(DISTINCT rule_id) OVER feature AS rules,
       note_id, rule_id, right(before_50, 40) || capture || left(after_50, 40) AS snippet
FROM model_hits
WINDOW feature AS (PARTITION BY index_pat_enc_csn_id, note_date, concept_term)
QUALIFY row_number() OVER (feature ORDER BY note_id, start_offset, rule_id, snippet) = 1
