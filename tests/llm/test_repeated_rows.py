"""Data skew tests for tables dominated by one duplicated row. Duplicates must be preserved and spread across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartsift.llm.bundles import TableStats, explode_bundles
from chartsift.llm.packing import pack_documents
from chartsift.llm.queries import tokenizer_path
from chartsift.llm.sharding import assign_shards
from chartsift.llm.simhash import near_duplicate_groups
from chartsift.llm.warc import read_archives, write_archives
from tests.llm.corpus import documents
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_sharding import get_shard_sizes
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support.sessions import (
    NO_AQE_SETTINGS,
    to_multiset,
    largest_partition_share,
    settings,
)

NUM_DUPLICATES = 2001
UNIQUE_ROWS = [(doc_id, f"made-up text number {doc_id}") for doc_id in range(1, 1000)]


@pytest.fixture(autouse=True)
def static_plans(spark):
    with settings(spark, NO_AQE_SETTINGS):
        yield


@pytest.fixture(
    params=[(None, None), (0, "the same made-up words " * 5)], ids=["nulls", "text"]
)
def repeated(request):
    return request.param


@pytest.fixture
def docs(spark, tmp_path, repeated):
    return documents(spark, tmp_path, [repeated] * NUM_DUPLICATES + UNIQUE_ROWS)


def test_bundles_are_bounded_and_lossless_on_key_collision(spark):
    rows = [(1, "a")] * 25 + [(1, "b")] * 3 + [(2, "c")] * 2 + [(3, "d")]
    df = spark.createDataFrame(rows, "key int, value string")
    stats = TableStats.take(df, "key", F.lit(1), task_bytes=160)
    bundles = stats.bundled(df)
    assert stats.total_bytes == len(rows)
    assert to_multiset(
        bundles.filter("value = 'a'").select("bundle", "copies")
    ) == to_multiset([(0, 10), (1, 10), (2, 5)])
    assert to_multiset(explode_bundles(bundles)) == to_multiset(rows)


def test_packing(docs):
    pieces, single_partition_pieces = (
        pack_documents(df, tokenizer_path(), end_id=1, task_bytes=50_000)
        for df in (docs, docs.coalesce(1))
    )
    assert largest_partition_share(pieces) < 0.35
    assert to_multiset(pieces) == to_multiset(single_partition_pieces)
    assert to_multiset(
        pieces.filter("length = doc_tokens").select("doc_id")
    ) == to_multiset(docs.select("doc_id"))
    assert max(get_sequence_lengths(pieces.collect())) <= 2048


def test_sharding(docs):
    assigned = assign_shards(docs, 10, rows_per_task=30)
    assert largest_partition_share(assigned) < 0.35
    assert get_shard_sizes(assigned.collect()) == [300] * 10
    assert to_multiset(assigned.drop("shard", "slot")) == to_multiset(docs)


def test_archiving(spark, docs, repeated):
    pages = docs.select(
        F.col("doc_id").alias("page_id"),
        F.lit("http://example.org/").alias("url"),
        "text",
    )
    records = read_archives(
        spark,
        write_archives(pages.withColumnRenamed("text", "html"), archive_bytes=200_000),
    )
    records = records.collect()
    assert max(Counter(record.file for record in records).values()) < 0.35 * len(
        records
    )
    assert (
        len({record.record_id for record in records})
        == len(records)
        == NUM_DUPLICATES + len(UNIQUE_ROWS)
    )

    page_id, html = repeated
    counts = Counter(
        (row.record_type, row.refers_to, row.payload_bytes)
        for row in records
        if row.page_id == page_id
    )
    if html:
        assert counts == {
            ("response", None, len(html)): 1,
            ("revisit", page_id, len(html)): NUM_DUPLICATES - 1,
        }
    else:
        assert counts == {("response", None, 0): NUM_DUPLICATES}


def test_near_duplicate_groups(docs, repeated):
    groups = near_duplicate_groups(docs)
    assert largest_partition_share(groups) < 0.35
    duplicate, *others = (
        (doc_id, component_id)
        for doc_id, _, component_id in reference_duplicate_groups(
            [repeated, *UNIQUE_ROWS]
        )
    )
    assert to_multiset(groups.select("doc_id", "component_id")) == to_multiset(
        [duplicate] * NUM_DUPLICATES + others
    )
