SELECT dataset, note_id, index_pat_enc_csn_id, pat_enc_csn_id, coalesce(text, '') AS note_text
FROM notes LEFT JOIN cleaned_texts USING (text_id)
