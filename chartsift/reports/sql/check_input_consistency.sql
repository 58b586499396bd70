WITH checked AS (
    SELECT dataset,
           studyid IS NULL OR pat_enc_csn_id IS NULL OR note_date IS NULL OR start_date IS NULL OR end_date IS NULL
               OR (dataset = 'historical' AND index_pat_enc_csn_id IS NULL) AS null_field,
           coalesce(note_text, '') = '' AS no_text,
           end_date <> start_date + 364 AS bad_window,
           row_number() OVER (
               PARTITION BY dataset, note_id, studyid, index_pat_enc_csn_id, pat_enc_csn_id, note_date, text_id,
                            start_date, end_date, note_type
           ) > 1 AS repeated_row,
           (SELECT count(DISTINCT studyid) > 1 FROM index_notes WHERE pat_enc_csn_id = n.pat_enc_csn_id)
               AS several_patients,
           pat_enc_csn_id = index_pat_enc_csn_id AS own_encounter,
           start_date IS NOT NULL AND end_date IS NOT NULL AND note_date NOT BETWEEN start_date AND end_date
               AS outside_window,
           index_pat_enc_csn_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM index_notes WHERE pat_enc_csn_id = n.index_pat_enc_csn_id)
               AS unknown_index,
           index_pat_enc_csn_id IS NOT NULL AND studyid IS NOT NULL
               AND EXISTS (SELECT 1 FROM index_notes WHERE pat_enc_csn_id = n.index_pat_enc_csn_id)
               AND NOT EXISTS (
                   SELECT 1 FROM index_notes WHERE pat_enc_csn_id = n.index_pat_enc_csn_id AND studyid = n.studyid
               ) AS other_patient
    FROM notes AS n
)
SELECT dataset, check_name, count(*) FILTER (fails) AS bad_rows
FROM checked UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE dataset)))
WHERE check_name IN ('null_field', 'no_text', 'bad_window', 'repeated_row')
   OR (dataset = 'index') = (check_name = 'several_patients')
GROUP BY ALL
