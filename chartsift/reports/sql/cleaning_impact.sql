CREATE OR REPLACE VIEW cleaned_texts AS
SELECT {'id': text_id, 'treatment': treatment} AS text_id, text
FROM (
    SELECT text_id, 'flattened' AS treatment, replace(note_text, chr(10), '  ') AS text FROM screened_texts
    UNION ALL SELECT text_id, 'excluded', text FROM stripping WHERE turn = 0
    UNION ALL SELECT text_id, 'cleaned', text FROM stripping WHERE turn = (SELECT count(*) FROM strips)
);

WITH found AS (
    SELECT dataset, h.text_id.treatment, concept_term, rule_id,
           if(dataset = 'index', pat_enc_csn_id, index_pat_enc_csn_id) AS encounter
    FROM notes JOIN text_hits AS h ON notes.text_id = h.text_id.id
)
SELECT dataset, treatment, concept_term, count(rule_id) AS hits, count(DISTINCT encounter) AS encounters
FROM (SELECT unnest(['index', 'historical']) AS dataset)
JOIN (SELECT unnest(['flattened', 'excluded', 'cleaned']) AS treatment) ON true
JOIN (SELECT DISTINCT concept_term FROM label_rules) ON true
LEFT JOIN found USING (dataset, treatment, concept_term)
GROUP BY ALL
