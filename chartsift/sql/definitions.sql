-- The terms in which the DuckDB statements of all jobs are written.

CREATE VIEW messages AS
SELECT DISTINCT md5_number(note_text) AS text_id, * FROM note_feed;

CREATE VIEW current_notes AS
SELECT * FROM messages QUALIFY revision = max(revision) OVER (PARTITION BY note_id) AND NOT is_deleted;

CREATE VIEW flagged AS
SELECT pat_enc_csn_id AS index_pat_enc_csn_id, studyid, clinic, enc_date,
       enc_date - 365 AS start_date, enc_date - 1 AS end_date
FROM encounters
WHERE is_index AND enc_date IS NOT NULL;

CREATE VIEW notes AS
SELECT 'index' AS dataset, md5_number(note_text) AS text_id, * FROM index_notes
UNION ALL BY NAME
SELECT 'historical' AS dataset, md5_number(note_text) AS text_id, * FROM historical_notes;

CREATE VIEW patient_groups AS
WITH RECURSIVE filings AS (SELECT DISTINCT studyid, pat_enc_csn_id FROM notes WHERE studyid IS NOT NULL),
links AS (SELECT DISTINCT a.studyid AS a, b.studyid AS b FROM filings AS a JOIN filings AS b USING (pat_enc_csn_id)),
reachable (studyid, other) AS (
    SELECT studyid, studyid FROM filings
    UNION
    SELECT studyid, b FROM reachable JOIN links ON a = other
)
SELECT studyid, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL;

-- Rules and labels

CREATE VIEW vetted_lines AS
SELECT line_no,
       CASE WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
            WHEN len(parts) <> 3 OR list_contains(parts, '') THEN 'malformed'
            WHEN try(regexp_matches('', parts[3])) IS NULL THEN 'invalid_pattern'
            WHEN regexp_matches('', parts[3]) THEN 'matches_empty'
            WHEN line_no > min(line_no) OVER (PARTITION BY line_text) THEN 'repeat'
            ELSE 'accepted' END AS status,
       parts[1] AS concept, parts[2] AS term, parts[3] AS pattern
FROM (SELECT *, string_split(line_text, chr(9)) AS parts FROM draft_rule_lines);

CREATE VIEW rule_list AS
SELECT min(rule_id) AS rule_id, concept, term, pattern FROM regex_rules GROUP BY ALL;

CREATE VIEW earned_labels AS
SELECT rule_id, step, concept_term
FROM rule_list JOIN label_rules ON CASE field WHEN 'concept' THEN concept = keyword ELSE contains(term, keyword) END;

CREATE VIEW labelled_rules AS
SELECT rule_id, concept, term, pattern, arg_max(concept_term, step) AS concept_term
FROM rule_list LEFT JOIN earned_labels USING (rule_id)
GROUP BY ALL;

-- Cleaning, once per distinct text. DuckDB's word classes know only ASCII, so other letters are added.
-- It also compiles a pattern anew for each row, so a pattern is tried only where its first words occur.

CREATE VIEW raw_texts AS
SELECT DISTINCT text_id, note_text FROM notes;

CREATE VIEW screened_texts AS
SELECT text_id, note_text,
       (SELECT min(step) FROM cleaning_rules WHERE kind = 'exclude' AND contains(opening, pattern)) AS excluded_by
FROM (SELECT *, lower(left(note_text, 100)) AS opening FROM raw_texts WHERE note_text IS NOT NULL);

CREATE VIEW strips AS
SELECT row_number() OVER (ORDER BY step) AS turn, step,
       replace(replace(replace(pattern, ' ', '\W+'),
           '\w', '(?-i:[\w' || letters || '])'), '\W', '(?-i:[^\w' || letters || '])') AS regex,
       string_split(replace(regexp_extract(pattern, '^(?:[a-z]+ |\\\W)+'), '\', ''), ' ') AS first_words
FROM cleaning_rules, (SELECT '\xC0-\xD6\xD8-\xF6\xF8-\x{7FF}\x{4000}-\x{9FFF}' AS letters)
WHERE kind = 'strip';

CREATE VIEW stripping AS
WITH RECURSIVE turns (text_id, turn, step, earlier, text) AS (
    SELECT text_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, replace(note_text, chr(10), '  ')
    FROM screened_texts WHERE excluded_by IS NULL
    UNION ALL
    SELECT text_id, strips.turn, strips.step, text,
           CASE WHEN list_bool_and([contains(lower(text), word) FOR word IN first_words])
                THEN regexp_replace(text, regex, ' ', 'gi') ELSE text END
    FROM turns JOIN strips ON strips.turn = turns.turn + 1
)
SELECT * FROM turns;

CREATE VIEW cleaned_texts AS
SELECT text_id, text FROM stripping WHERE turn = (SELECT count(*) FROM strips);

CREATE VIEW firings AS
SELECT text_id, excluded_by AS step FROM screened_texts WHERE excluded_by IS NOT NULL
UNION ALL
SELECT text_id, step FROM stripping WHERE text <> earlier;

-- Hits. Letters outside ASCII are masked as "_" in texts and patterns alike, which makes them word
-- characters for DuckDB. Captures are then cut from the unmasked text by their offsets. A pattern that
-- spells out words of four or more letters is taken to need one of them.

CREATE VIEW searches AS
SELECT rule_id, '(?i)' || regexp_replace(pattern, '[^\PLa-zA-Z]', '_', 'g') AS regex,
       regexp_extract_all(lower(regexp_replace(pattern, '\\.|\[.*?\]|.[?*]', ' ', 'g')), '[a-z]{4,}') AS words
FROM rule_list;

CREATE VIEW masked_texts AS
SELECT text_id, lower(regexp_replace(text, '[^\PLa-zA-Z]', '_', 'g')) AS masked FROM cleaned_texts;

CREATE VIEW trials AS
SELECT DISTINCT text_id, rule_id
FROM masked_texts
JOIN (SELECT rule_id, unnest(if(words = [], [''], words)) AS word FROM searches) ON contains(masked, word);

CREATE VIEW spans AS
WITH cuts AS (
    SELECT text_id, rule_id, regexp_extract_all(masked, regex) AS found, string_split_regex(masked, regex) AS gaps
    FROM trials JOIN masked_texts USING (text_id) JOIN searches USING (rule_id)
)
SELECT text_id, rule_id, (place - 1)::INTEGER AS hit_pos, width,
       (sum(gap + width) OVER (PARTITION BY text_id, rule_id ORDER BY place) - width)::INTEGER AS start_offset
FROM (
    SELECT text_id, rule_id, generate_subscripts(found, 1) AS place,
           length(unnest(found)) AS width, length(unnest(gaps[:len(found)])) AS gap
    FROM cuts
);

CREATE VIEW text_hits AS
SELECT text_id, rule_id, concept, term, concept_term, hit_pos, start_offset,
       substr(text, start_offset + 1, width) AS capture,
       substr(text, greatest(start_offset - 50, 0) + 1, least(start_offset, 50)) AS before_50,
       substr(text, start_offset + width + 1, 50) AS after_50
FROM spans JOIN cleaned_texts USING (text_id) JOIN labelled_rules USING (rule_id);

CREATE VIEW note_hits AS
SELECT * FROM notes JOIN text_hits USING (text_id);

CREATE VIEW labelled_hits AS
SELECT * FROM note_hits WHERE concept_term IS NOT NULL;

-- The feature tables

CREATE VIEW index_rows AS
SELECT DISTINCT pat_enc_csn_id, note_date, concept_term, capture AS text_string
FROM labelled_hits WHERE dataset = 'index';

CREATE VIEW cohort AS
SELECT DISTINCT pat_enc_csn_id AS member FROM labelled_hits WHERE dataset = 'index';

CREATE VIEW cohort_history AS
SELECT *, coalesce(pat_enc_csn_id = index_pat_enc_csn_id, false) AS is_own
FROM notes SEMI JOIN cohort ON index_pat_enc_csn_id IS NOT DISTINCT FROM member
WHERE dataset = 'historical';

CREATE VIEW history_hits AS
SELECT * FROM cohort_history JOIN text_hits USING (text_id);

CREATE VIEW model_hits AS
SELECT * FROM history_hits WHERE concept_term IS NOT NULL AND NOT is_own;

CREATE VIEW model_rows AS
SELECT DISTINCT index_pat_enc_csn_id, note_date, concept_term FROM model_hits;

CREATE VIEW positive_rows AS
SELECT index_pat_enc_csn_id AS pat_enc_csn_id, coalesce(dates, 0) AS note_count
FROM (SELECT DISTINCT index_pat_enc_csn_id FROM cohort_history)
LEFT JOIN (
    SELECT studyid, index_pat_enc_csn_id, count(DISTINCT note_date) AS dates
    FROM history_hits WHERE studyid IS NOT NULL GROUP BY ALL
) USING (index_pat_enc_csn_id);

CREATE VIEW feature_rows AS
SELECT 'nlp_index' AS table_name, *, NULL::BIGINT AS note_count FROM index_rows
UNION ALL
SELECT 'nlp_model', *, NULL, NULL FROM model_rows
UNION ALL
SELECT 'nlp_positive', pat_enc_csn_id, NULL, NULL, NULL, note_count FROM positive_rows;
