"""Operators that prepare a text corpus for training language models.

They take a DataFrame of *documents* with ``doc_id`` and ``text`` columns. Other columns, regardless of name, are
ignored by the operators that report on documents and passed through by those that filter or rewrite them.
Unless documented otherwise, null text is treated as empty, each row is processed independently even if its id
is null or duplicated, texts are not truncated, and empty input produces an empty result.
"""
