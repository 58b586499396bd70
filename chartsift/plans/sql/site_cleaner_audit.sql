SELECT dataset,
       CASE WHEN contains(line, 'family history') THEN 'family history' ELSE 'denies' END AS pattern,
       count(*) AS frequency
FROM (SELECT dataset, unnest(string_split(lower(note_text), chr(10))) AS line FROM notes)
WHERE contains(line, 'family history') OR contains(line, 'denies')
GROUP BY ALL
