"""Near-duplicate detection using SimHash fingerprints, joined on the codewords of a covering code."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.arrays import rebatch_by_bytes
from chartsift.llm.documents import identity, select_texts, get_column_type
from chartsift.operators.components import connected_components
from chartsift.operators.joins import salted_join, bloom_filter_by_keys
from chartsift.storage.scratch import checkpoint

BITS = 64
SEED = 42

# Anchors are the 64-bit values whose set-bit positions XOR to zero: the Hamming (63, 57) code,
# with bit 0 unconstrained. Every other value is one bit flip away from an anchor.
COVERING_RADIUS = 1
# Caps the broadcast table of anchor offsets at 679,121 masks (those with up to four set bits).
MAX_PROBE_RADIUS = 4

_HASH_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bitwise strict majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. Text with fewer than ``shingle_words`` words forms
    a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of each row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            values = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": pa.array(values, pa.int64())}
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches,
        f"doc_id {get_column_type(docs, 'doc_id')}, fingerprint bigint",
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, *, host_reach: int = 0
) -> DataFrame:
    """Find all fingerprint pairs ``a`` < ``b`` within Hamming distance ``max_distance``.

    The input must be materialised and have distinct ``fingerprint`` values. The output may have duplicate pairs.

    Each fingerprint is indexed under its covering anchor and probes every anchor within the covering radius plus
    ``max_distance``. By the triangle inequality, this includes the anchors of all its neighbours, so the two
    sides can be joined on the anchor (Afrati et al., "Anchor-points algorithms for Hamming and edit distances
    using MapReduce", 2014). An anchor covers only 65 values, so the join has no hot keys and the cost stays
    linear regardless of the number of near-duplicates.

    At distance 2, each fingerprint probes about 684 anchors. Almost all probes have no match, and a Bloom filter
    drops them before the shuffle. If the corpus is large enough to saturate the filter, ``host_reach=1`` moves one
    bit of radius from the probe side to the index side, finding the same pairs with a fan-out of 65.
    """
    radii = (COVERING_RADIUS + host_reach, COVERING_RADIUS + max_distance - host_reach)
    if not 0 <= host_reach <= max_distance or max(radii) > MAX_PROBE_RADIUS:
        raise ValueError(
            f"host_reach and max_distance - host_reach must be 0 to {MAX_PROBE_RADIUS - COVERING_RADIUS}"
        )
    index_df = _expand_to_anchors(fingerprints, radii[0]).toDF("anchor", "a")
    probe_df = _expand_to_anchors(fingerprints, radii[1]).toDF("anchor", "b")
    candidates = bloom_filter_by_keys(
        probe_df, F.col("anchor"), index_df.select("anchor")
    ).join(index_df, "anchor")
    a, b = F.col("a"), F.col("b")
    return candidates.filter(
        (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    ).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    host_reach: int = 0,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before comparison, and no text is shuffled.

    Null texts and texts with no words get fingerprint 0 and are clustered like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the group is null. Other columns are ignored, and empty
    input gives empty output.
    """
    fingerprints = checkpoint(
        fingerprint_documents(docs, shingle_words).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each row has a large fan-out, so repartition explicitly to stop AQE from coalescing these small partitions.
    distinct_df = checkpoint(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
        .repartition(num_partitions)
    )
    edges = find_near_duplicate_pairs(distinct_df, max_distance, host_reach=host_reach)

    joined_df = distinct_df.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    members = checkpoint(
        joined_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = salted_join(
        members, component_ids, "component", ["fingerprint"]
    ).select("fingerprint", "component_id")
    return salted_join(fingerprints, lookup_df, "fingerprint", ["row"]).drop("row")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    host_reach: int = 0,
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``near_duplicate_groups`` group, preserving all columns."""
    groups = near_duplicate_groups(
        docs.select(identity().alias("doc_id"), "text"),
        shingle_words=shingle_words,
        max_distance=max_distance,
        host_reach=host_reach,
    )
    min_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias("identity")
    )
    # Match the join key types exactly so that deduplication and the join share a single shuffle of the text.
    keyed_df = docs.select(
        identity().cast(min_ids.schema[0].dataType).alias("identity"),
        F.struct("*").alias("row"),
    )
    return (
        keyed_df.dropDuplicates(["identity"])
        .join(min_ids.distinct(), "identity")
        .select("row.*")
    )


def _expand_to_anchors(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode each fingerprint into one (anchor, fingerprint) row per anchor within Hamming distance ``radius``."""
    fingerprint_col = F.col("fingerprint")
    offsets = _anchor_offsets(fingerprints.sparkSession, radius).hint("broadcast")
    return (
        fingerprints.select(
            fingerprint_col, _syndrome(fingerprint_col).alias("syndrome")
        )
        .join(offsets, "syndrome")
        .select(fingerprint_col, F.explode("offsets").alias("offset"))
        .select(fingerprint_col.bitwiseXOR(F.col("offset")), fingerprint_col)
    )


def _syndrome(value: Column) -> Column:
    """Compute the syndrome of ``value``: the XOR of its set-bit positions, which is 0 for an anchor."""
    parity_bits = []
    for power in range(BITS.bit_length() - 1):
        mask = _to_signed(
            sum(1 << position for position in range(BITS) if position >> power & 1)
        )
        parity_bits.append(
            F.bit_count(value.bitwiseAND(F.lit(mask))) % 2 * (1 << power)
        )
    return reduce(operator.add, parity_bits)


def _anchor_offsets(spark: SparkSession, radius: int) -> DataFrame:
    """Build a lookup table from each syndrome to the XOR masks of up to ``radius`` set bits that zero it."""
    offsets = [[] for _ in range(BITS)]
    for n_bits in range(radius + 1):
        for positions in combinations(range(BITS), n_bits):
            offsets[reduce(operator.xor, positions, 0)].append(
                _to_signed(sum(1 << position for position in positions))
            )
    columns = {
        "syndrome": pa.array(range(BITS), pa.int32()),
        "offsets": pa.array(offsets, pa.list_(pa.int64())),
    }
    return spark.createDataFrame(pa.table(columns))


def _to_signed(value: int) -> int:
    return value - (value >> (BITS - 1) << BITS)
