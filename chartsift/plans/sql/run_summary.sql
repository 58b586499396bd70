SELECT 'nlp_positive' AS table_name, count(*) AS row_count, count(DISTINCT pat_enc_csn_id) AS encounters,
       coalesce(sum(note_count), 0)::BIGINT AS note_count_sum
FROM positive_rows
UNION ALL SELECT 'nlp_model', count(*), count(DISTINCT index_pat_enc_csn_id), NULL FROM model_rows
UNION ALL SELECT 'nlp_index', count(*), count(DISTINCT pat_enc_csn_id), NULL FROM index_rows
UNION ALL SELECT 'index_notes', count(*), NULL, NULL FROM index_notes
UNION ALL SELECT 'historical_notes', count(*), NULL, NULL FROM historical_notes
UNION ALL SELECT 'nlp_regex', count(*) + (SELECT count(concept_term) FROM history_hits), NULL, NULL
FROM labelled_hits WHERE dataset = 'index'
