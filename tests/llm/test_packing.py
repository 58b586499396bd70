import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartsift.llm.packing import (
    assemble_sequences,
    differencing_partition,
    fill_windows,
    pack_documents,
    plan_pool,
)
from chartsift.llm.queries import packed_pieces, tokenizer_path
from chartsift.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_input_rows, write_corpus
from tests.support.sessions import to_multiset

FRAGMENTS = [
    *" \n\t\xa0\x85\x1c",
    "  ",
    "\r\n",
    "'s",
    "'LL",
    "word",
    "É",
    "42",
    "?!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path())


def get_sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_fast_encoder_matches_reference_tokenizer(encoder, plain_ids, text):
    assert encoder.encode(text).tolist() == plain_ids(text)


def test_encoder_handles_long_whitespace_run(encoder, plain_ids):
    text = "a" + " " * 1_100_000 + "b"
    assert encoder.encode(text).tolist() == plain_ids(text)


def test_encoder_falls_back_for_other_tokenizer_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert TextEncoder(path).encode("Two  Words").tolist() == expected


def test_differencing_partition_matches_known_results():
    assert sorted(total for total, _ in differencing_partition([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(total for total, _ in differencing_partition([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_fill_windows_adds_windows_on_overflow():
    assert len(fill_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(fill_windows([8, 7, 6, 5, 4], 15)) == 3
    assert sorted(fill_windows([6] * 50, 10)) == [[index] for index in range(50)]
    assert fill_windows([], 10) == []


def test_plan_pool_splits_documents_only_when_packing_is_inefficient():
    rng = random.Random(1)
    doc_lengths = np.array([rng.randrange(1, 900) for _ in range(2000)])
    assert len(plan_pool(doc_lengths, 2048, 0.02)[0]) == len(doc_lengths)
    _, piece_lengths, sequence_ids = plan_pool(np.full(500, 1100), 2048, 0.02)
    assert piece_lengths.sum() / (2048 * (sequence_ids.max() + 1)) > 0.97


def test_every_token_is_packed_exactly_once(spark, data_root, tmp_path, plain_ids):
    rows = [
        *read_input_rows(data_root, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS[:8],
    ]
    pieces = packed_pieces(spark, write_corpus(tmp_path, documents=rows)).collect()
    ids_by_doc = {
        doc_id: np.array([*plain_ids(text), 1], "<u4") for doc_id, text in rows
    }
    packed_counts = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.97 * 2048 * len(lengths)


def test_packs_and_assembles_edge_case_rows(spark, tmp_path, plain_ids):
    docs = documents(spark, tmp_path, EDGE_CASE_ROWS)
    pieces, single_partition_pieces = (
        pack_documents(
            df, tokenizer_path(), end_id=50256, capacity=512, pool_bytes=100_000
        )
        for df in (docs, docs.coalesce(1))
    )
    assert to_multiset(pieces) == to_multiset(single_partition_pieces)
    assert to_multiset(pieces.filter("start = 0").select("doc_id")) == to_multiset(
        [doc_id] for doc_id, _ in EDGE_CASE_ROWS
    )

    token_counts = Counter()
    for _, data, lengths in assemble_sequences(
        pieces, pad_id=70_000, capacity=512
    ).collect():
        token_ids = np.frombuffer(data, "<u4").tolist()
        assert token_ids[sum(lengths) :] == [70_000] * (512 - sum(lengths))
        token_counts.update(token_ids[: sum(lengths)])
    assert token_counts == Counter(
        token_id for _, text in EDGE_CASE_ROWS for token_id in [*plain_ids(text), 50256]
    )
