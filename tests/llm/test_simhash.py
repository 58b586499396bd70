import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from chartsift.llm.queries import simhash_groups
from chartsift.llm.simhash import drop_near_duplicates, find_near_duplicate_pairs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    lower_ascii,
    generate_random_text,
    count_column_shuffles,
    split_on_whitespace,
    write_corpus,
)
from tests.support.sessions import NO_AQE_SETTINGS, to_multiset, settings


def reference_fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = Counter(
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    )
    hashes = [
        (xxhash.xxh64_intdigest(shingle.encode(), 42), count)
        for shingle, count in shingles.items()
    ]
    bit_counts = [
        sum(count for value, count in hashes if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = [{i} for i in range(len(fingerprints))]
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a][1] ^ fingerprints[b][1]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    return [
        (doc_id, value, min(fingerprints[i][0] for i in group))
        for (doc_id, value), group in zip(fingerprints, groups)
    ]


def test_groups_match_all_pairs_reference(spark, data_root, tmp_path):
    rng = random.Random(8)
    rows = [
        *read_input_rows(data_root, "documents", "doc_id", "text", scale="sf0.001"),
        *EDGE_CASE_ROWS[:11],
    ]
    words = generate_random_text(rng, 1500).split()
    for doc_id in range(5060, 5000, -1):
        words[rng.randrange(len(words))] = "edited"
        rows.append((doc_id, " ".join(words)))

    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_duplicate_groups(rows)
    ]
    assert (
        max(
            Counter(
                component_id for _, component_id in {row[1:] for row in expected}
            ).values()
        )
        > 5
    )
    assert to_multiset(
        simhash_groups(spark, write_corpus(tmp_path, documents=rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("max_distance", "host_reach"), [(0, 0), (1, 0), (2, 0), (2, 1), (3, 1)]
)
def test_near_duplicate_pairs_have_no_false_negatives_or_positives(
    spark, max_distance, host_reach
):
    rng = random.Random(9)
    values = set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))):
        flippable_bits = [0, 63, *rng.sample(range(1, 63), 6)]
        values |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            for _ in range(25)
        }
    signed = sorted(value - (value >> 63 << 64) for value in values)
    expected = {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    fingerprints = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )
    assert (
        set(
            map(
                tuple,
                find_near_duplicate_pairs(
                    fingerprints, max_distance, host_reach=host_reach
                ).collect(),
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, tmp_path):
    duplicates = list(
        enumerate(
            ["One  TEXT, copied\nvery often", "one text, copied very often"] * 450
        )
    )
    docs = documents(spark, tmp_path, [*duplicates, *EDGE_CASE_ROWS])
    with settings(spark, NO_AQE_SETTINGS):
        deduplicated = drop_near_duplicates(docs)
        assert count_column_shuffles(deduplicated, "text") == 1
    assert deduplicated.dtypes == docs.dtypes
    dropped = [(9002, ""), EDGE_CASE_ROWS[2], (None, None), (9009, "a repeated row")]
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [duplicates[0], *EDGE_CASE_ROWS]
    ) - to_multiset(dropped)
