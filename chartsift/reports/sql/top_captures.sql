SELECT concept_term, row_number() OVER (PARTITION BY concept_term ORDER BY notes DESC, wording)::INTEGER AS place,
       wording, notes, patients
FROM (
    SELECT concept_term, lower(capture) AS wording,
           count(DISTINCT note_id) AS notes, count(DISTINCT studyid) AS patients
    FROM labelled_hits GROUP BY ALL
)
QUALIFY place <= 10
