import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartsift.llm.queries import shard_manifest
from chartsift.llm.sharding import assign_shards, shard_capacities, ring, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_input_rows, write_corpus
from tests.support.sessions import (
    NO_AQE_SETTINGS,
    to_multiset,
    largest_partition_share,
    settings,
)


def make_numbered_documents(spark, count):
    return spark.range(count).select(
        F.col("id").alias("doc_id"), F.lit("one text").alias("text")
    )


def get_shard_sizes(rows):
    """Return the sorted row counts per shard, asserting that each shard's slots are contiguous from 0."""
    sizes = Counter(row.shard for row in rows)
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    )
    return sorted(sizes.values())


def test_shard_assignment_matches_sequential_insertion(spark):
    docs = make_numbered_documents(spark, 1003)
    points, owners = ring(7, 8)
    keys = docs.select(F.xxhash64("doc_id"), "doc_id").collect()
    capacities = shard_capacities(1003, 7, 0)
    loads = [0] * 7
    expected = []
    for node, _, doc_id in sorted(
        (bisect_left(points, key_hash) % len(points), key_hash, doc_id)
        for key_hash, doc_id in keys
    ):
        while loads[owners[node]] == capacities[owners[node]]:
            node = (node + 1) % len(points)
        expected.append((doc_id, owners[node], loads[owners[node]]))
        loads[owners[node]] += 1
    assert to_multiset(
        assign_shards(docs, 7, virtual_nodes=8).drop("text")
    ) == to_multiset(expected)


def test_manifest_lists_all_rows_in_balanced_shards(spark, data_root, tmp_path):
    rows = [*read_input_rows(data_root, "documents", "doc_id", "text"), *EDGE_CASE_ROWS]
    manifest = shard_manifest(spark, write_corpus(tmp_path, documents=rows)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(row[:4] for row in manifest) == to_multiset(
        (doc_id, len(data) + 16, zlib.crc32(data), "rows") for doc_id, data in encoded
    )
    sizes = get_shard_sizes(manifest)
    assert (len(sizes), sizes[-1] - sizes[0]) == (40, 1)


def test_adding_shard_reassigns_few_documents_and_fewer_with_slack(spark):
    def get_reassigned_fraction(slack):
        before, after = (
            assign_shards(make_numbered_documents(spark, 40_000), count, slack=slack)
            for count in (40, 41)
        )
        return (
            before.select("doc_id", "shard")
            .exceptAll(after.select("doc_id", "shard"))
            .count()
            / 40_000
        )

    assert get_reassigned_fraction(0.25) < get_reassigned_fraction(0) < 2 / 41


@pytest.mark.parametrize("key", ["source", "doc_id"])
def test_hot_key_is_distributed_across_shards_and_tasks(spark, key):
    docs = make_numbered_documents(spark, 3000).withColumn(
        "text", F.col("doc_id").cast("string")
    )
    docs = docs.withColumn(key, F.when(F.col("doc_id") % 4 == 0, F.col("doc_id")))
    with settings(spark, NO_AQE_SETTINGS):
        assigned = assign_shards(docs, 10, key=key, rows_per_task=30)
        assert largest_partition_share(assigned) < 0.3
        assert get_shard_sizes(assigned.collect()) == [300] * 10


def test_write_shards_preserves_columns_and_slots(spark, tmp_path):
    docs = documents(spark, tmp_path, EDGE_CASE_ROWS)
    write_shards(
        assign_shards(docs.withColumn("shard", F.lit("stale")), 3), tmp_path / "shards"
    )
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(stored.drop("shard", "slot")) == to_multiset(docs)
    assert get_shard_sizes(stored.collect()) == [4, 5, 5]
