SELECT note_id, index_pat_enc_csn_id, rule_id, hit_pos, start_offset, capture,
       before_50 AS precontext, after_50 AS postcontext
FROM note_hits WHERE dataset = 'historical'
