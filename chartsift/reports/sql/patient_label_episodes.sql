WITH days AS (
    SELECT *, coalesce(note_date - lag(note_date) OVER in_order > 30, true) AS is_start
    FROM (SELECT DISTINCT studyid, concept_term, note_date FROM labelled_hits)
    WHERE studyid IS NOT NULL AND note_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY studyid, concept_term ORDER BY note_date)
)
SELECT studyid, concept_term, episode_no::INTEGER AS episode_no,
       min(note_date) AS first_date, max(note_date) AS last_date, count(*) AS mention_dates
FROM (SELECT *, count_if(is_start) OVER (PARTITION BY studyid, concept_term ORDER BY note_date) AS episode_no FROM days)
GROUP BY ALL
