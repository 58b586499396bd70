WITH has AS (
    SELECT *, count(*) OVER (PARTITION BY concept_term) AS ids
    FROM (SELECT DISTINCT index_pat_enc_csn_id AS id, concept_term FROM model_rows WHERE id IS NOT NULL)
)
SELECT *, with_both * (SELECT count(DISTINCT id) FROM has) / (with_a * with_b) AS lift
FROM (
    SELECT a.concept_term AS label_a, b.concept_term AS label_b, a.ids AS with_a, b.ids AS with_b, count(*) AS with_both
    FROM has AS a JOIN has AS b ON a.id = b.id AND a.concept_term < b.concept_term
    GROUP BY ALL
)
