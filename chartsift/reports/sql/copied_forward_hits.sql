SELECT studyid, concept_term, right(before_50, 30) || capture || left(after_50, 30) AS snippet,
       count(DISTINCT note_date) AS mention_dates, min(note_date) AS first_date, max(note_date) AS last_date,
       count(DISTINCT note_id) AS notes
FROM labelled_hits
WHERE studyid IS NOT NULL AND note_date IS NOT NULL
GROUP BY ALL
HAVING mention_dates > 1
