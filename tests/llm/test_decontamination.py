import hashlib
import random
from collections import defaultdict

import pytest

from chartsift.llm.decontamination import measure_contamination, drop_contaminated
from chartsift.llm.positional_index import PositionalIndex
from chartsift.llm.queries import benchmark_overlap
from chartsift.operators.joins import FILTER_WORDS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    documents,
    read_input_rows,
    write_corpus,
)
from tests.support.sessions import LARGE_INPUT_SETTINGS, to_multiset, settings

ITEM_SCHEMA = "item_id bigint, text string"


def get_ngrams(text, ngram_size):
    words = alphanumeric_words(text)
    return [
        tuple(words[i : i + ngram_size])
        for i in range(max(1, len(words) - ngram_size + 1))
        if words
    ]


def reference_overlap(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in get_ngrams(text, ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_item_ids
        ), digest, bool(matched_positions)


def reference_proximity_words(text, items, ngram_size, slop):
    """Count words in minimal spans that contain an n-gram as a subsequence, with at most ``slop`` extra words."""

    def has_ngram(span, ngram):
        remaining = iter(span)
        return all(word in remaining for word in ngram)

    words = alphanumeric_words(text)
    matched_positions = set()
    for ngram in {
        ngram for _, item_text in items for ngram in get_ngrams(item_text, ngram_size)
    }:
        for start in range(len(words)):
            for end in range(
                start + len(ngram), min(len(words), start + len(ngram) + slop) + 1
            ):
                span = words[start:end]
                if (
                    has_ngram(span, ngram)
                    and not has_ngram(span[1:], ngram)
                    and not has_ngram(span[:-1], ngram)
                ):
                    matched_positions.update(range(start, end))
    return len(matched_positions)


def test_overlap_matches_brute_force_reference(spark, data_root, tmp_path):
    rows = [*read_input_rows(data_root, "documents", "doc_id", "text"), *EDGE_CASE_ROWS]
    items = read_input_rows(data_root, "benchmark", "item_id", "text")
    items += [
        (100, None),
        (101, "?!"),
        (102, "AND its-end"),
        (9, "very long text " * 5),
        (9, "Repeated"),
        (None, "id"),
    ]
    expected = list(reference_overlap(rows, items * 2, 10))
    assert 10 < sum(row[-1] for row in expected) < 200
    actual = benchmark_overlap(
        spark, write_corpus(tmp_path, documents=rows, benchmark=items * 2)
    ).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(expected)


@pytest.mark.parametrize(
    ("slop", "chosen"), [(0, {}), (1, LARGE_INPUT_SETTINGS), (3, {})]
)
def test_search_with_slop_matches_reference_across_segments_and_blocks(
    spark, tmp_path, slop, chosen
):
    rng = random.Random(slop)
    rows = [
        (n, " ".join(rng.choices("aabcde", k=rng.randrange(25)))) for n in range(200)
    ]
    items = [
        (n, " ".join(rng.choices("aabcdez", k=rng.randrange(3, 8)))) for n in range(12)
    ]
    PositionalIndex.build(
        documents(spark, tmp_path, rows), tmp_path / "index", segment_bytes=1500
    )
    index = PositionalIndex.open(spark, tmp_path / "index")
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    with settings(spark, chosen):
        matches = index.search(benchmark, window=4, slop=slop, block_words=20).collect()

    def count_matched_words(doc_id, exact_only):
        doc_matches = (
            match
            for match in matches
            if match.doc_id == doc_id and (match.exact or not exact_only)
        )
        return len(
            {
                position
                for match in doc_matches
                for position in range(match.start, match.end)
            }
        )

    assert [count_matched_words(doc_id, True) for doc_id, _ in rows] == [
        row[2] for row in reference_overlap(rows, items, 4)
    ]
    assert [count_matched_words(doc_id, False) for doc_id, _ in rows] == [
        reference_proximity_words(text, items, 4, slop) for _, text in rows
    ]


def test_inserted_word_gives_proximity_match_but_no_exact_match(spark, tmp_path):
    docs = documents(spark, tmp_path, [(1, "so: one two, um, three four!")])
    items = spark.createDataFrame([(7, "One two three four")], ITEM_SCHEMA)
    (actual,) = measure_contamination(
        PositionalIndex.build(docs), items, slop=1
    ).collect()
    assert actual == (1, 6, 0, [], 5, [(1, 6, 7, False)])


@pytest.mark.parametrize(
    "chosen", [{}, LARGE_INPUT_SETTINGS], ids=["broadcast", "screened"]
)
def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, tmp_path, chosen):
    docs = documents(spark, tmp_path, EDGE_CASE_ROWS)
    items = spark.createDataFrame(
        [(1, "another text"), (2, "without an id")], ITEM_SCHEMA
    )
    contaminated_docs = docs.filter("text like 'another%' or text like '%without%'")
    with settings(spark, chosen):
        assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
            docs
        ) - to_multiset(contaminated_docs)


def test_keeps_false_positives_from_saturated_prefilter(spark, tmp_path):
    docs = documents(
        spark,
        tmp_path,
        [(n, "a leaked answer" if n % 2 else "clean words") for n in range(400)],
    )
    items = spark.createDataFrame([(1, "leaked answer")], ITEM_SCHEMA)
    with settings(spark, LARGE_INPUT_SETTINGS | {FILTER_WORDS_SETTING: "1"}):
        assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
            docs.filter("doc_id % 2 = 0")
        )
