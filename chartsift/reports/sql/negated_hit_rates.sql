SELECT dataset, concept_term, count(*) AS hits,
       count(*) FILTER (
           regexp_matches(lower(string_split(right(before_50, 40), '.')[-1]), 'denies|no sign of|negative for|without')
       ) AS negated_hits,
       negated_hits / hits AS negated_share
FROM labelled_hits
GROUP BY dataset, concept_term
