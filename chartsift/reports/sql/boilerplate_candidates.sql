SELECT concept_term, lower(right(before_50, 20) || capture || left(after_50, 20)) AS passage,
       count(DISTINCT studyid) AS patients, count(DISTINCT note_id) AS notes
FROM labelled_hits
WHERE studyid IS NOT NULL
GROUP BY ALL
HAVING patients >= 2 AND patients * 100 >= (SELECT count(DISTINCT studyid) FROM notes)
