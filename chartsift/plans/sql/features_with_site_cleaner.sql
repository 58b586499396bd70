CREATE OR REPLACE VIEW cleaned_texts AS
SELECT text_id, array_to_string([
    line FOR line IN string_split(note_text, chr(10))
    IF NOT contains(lower(line), 'family history') AND NOT contains(lower(line), 'denies')
], ' ') AS text
FROM raw_texts;

SELECT * FROM feature_rows
