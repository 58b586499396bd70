SELECT concept_term,
       row_number() OVER (
           PARTITION BY concept_term ORDER BY md5(concat_ws(':', note_id, rule_id, hit_pos)), snippet
       )::INTEGER AS draw_no,
       note_id, rule_id, hit_pos, snippet, count(*) OVER (PARTITION BY concept_term) AS stratum_size
FROM (
    SELECT DISTINCT concept_term, note_id, rule_id, hit_pos,
           right(before_50, 40) || capture || left(after_50, 40) AS snippet
    FROM labelled_hits
)
QUALIFY draw_no <= 25
