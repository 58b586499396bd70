SELECT lower(left(n.note_text, 40)) AS opening, count(DISTINCT studyid) AS patients, count(DISTINCT note_id) AS notes,
       count(DISTINCT note_id) FILTER (is_labelled) AS labelled_notes
FROM notes AS n
JOIN screened_texts USING (text_id)
LEFT JOIN (SELECT DISTINCT text_id, true AS is_labelled FROM labelled_hits) USING (text_id)
WHERE studyid IS NOT NULL AND length(n.note_text) >= 40 AND excluded_by IS NULL
GROUP BY ALL
HAVING patients >= 2 AND patients * 100 >= (SELECT count(DISTINCT studyid) FROM notes)
