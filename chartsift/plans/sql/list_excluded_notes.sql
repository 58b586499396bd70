SELECT dataset, note_id, index_pat_enc_csn_id, pattern AS phrase,
       left(notes.note_text, 100) AS opening, length(notes.note_text)::INTEGER AS note_length
FROM notes JOIN screened_texts USING (text_id) JOIN cleaning_rules ON step = excluded_by
