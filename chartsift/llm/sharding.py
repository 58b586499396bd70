"""Assign documents to shards using consistent hashing with bounded loads."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal
from chartsift.operators.partitioning import broadcast_if_small
from chartsift.storage.scratch import checkpoint

_RUN_COLUMNS = ("arc", "slice", "first_rank", "end_rank", "shard", "first_slot")


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    rows_per_task: int = 250_000,
) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Each shard owns ``virtual_nodes`` points on a hash ring, and a document maps to the first point at or after
    the hash of its ``key``. If that shard is full, the document moves clockwise to the next point whose shard has
    capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads", 2018). With no
    ``slack``, shard row counts differ by at most one. Otherwise a shard may exceed the mean by that fraction,
    and fewer documents are reassigned when documents or shards are added.

    Documents are assigned one arc (hash range) at a time, so planning needs only per-arc row counts, and a single
    shuffle ranks the documents within their arcs. An arc with more than ``rows_per_task`` rows, e.g. from a hot
    key, is salted by id. If it is still skewed, it is salted by id and text, then by a checkpointed row id. Text
    is therefore normally read only once, but ``docs`` must be deterministic across reads.

    Null keys are hashed like any other, and duplicate rows each get a slot. Existing ``shard`` and ``slot`` columns
    are replaced. All other columns pass through, including text of any length. Empty input gives empty output.
    """
    if shard_count < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shard_count and virtual_nodes must be positive, and slack must not be negative"
        )
    points, owners = ring(shard_count, virtual_nodes)
    hashed_df = docs.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        F.xxhash64(key).alias("position"),
        F.xxhash64(F.lit("lot"), "doc_id").alias("id_lot"),
        F.xxhash64("text", "doc_id").alias("lot"),
    ).withColumn("arc", _count_below(points, F.col("position")) % len(points))

    hashed_df, slice_sizes = _slice_arcs(hashed_df, len(points), rows_per_task)
    runs = walk_ring(
        sorted(slice_sizes),
        owners,
        shard_capacities(sum(size for _, _, size in slice_sizes), shard_count, slack),
    )
    columns = {
        name: pa.array([run[i] for run in runs], pa.int64())
        for i, name in enumerate(_RUN_COLUMNS)
    }
    runs_df = broadcast_if_small(
        docs.sparkSession.createDataFrame(pa.table(columns)), len(runs)
    )

    rank = (
        F.row_number().over(
            Window.partitionBy("arc", "slice").orderBy("position", "lot")
        )
        - 1
    )
    return (
        hashed_df.withColumn("rank", rank)
        .join(runs_df, ["arc", "slice"])
        .filter(
            (F.col("first_rank") <= F.col("rank")) & (F.col("rank") < F.col("end_rank"))
        )
        .select(
            "row.*",
            F.col("shard").cast("int"),
            (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, out_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(out_dir))


def ring(shard_count: int, virtual_nodes: int) -> tuple[list[int], list[int]]:
    """Return the ring's sorted signed 64-bit points and their shards. Adding shards never moves existing points."""
    nodes = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - (1 << 63), shard)
        for shard in range(shard_count)
        for node in range(virtual_nodes)
    )
    return [point for point, _ in nodes], [shard for _, shard in nodes]


def shard_capacities(row_count: int, shard_count: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    base_capacity, remainder = divmod(
        row_count + math.ceil(row_count * slack), shard_count
    )
    return [base_capacity + (shard < remainder) for shard in range(shard_count)]


def walk_ring(
    slice_sizes: Iterable[tuple[int, int, int]],
    owners: Sequence[int],
    capacities: Sequence[int],
) -> list[tuple]:
    """Assign each (arc, slice, row count) to shards in order, returning runs of ranks as ``_RUN_COLUMNS`` tuples.

    Each run either exhausts its slice or fills its shard, so there are at most as many runs as slices plus shards.
    """
    loads, runs = [0] * len(capacities), []
    for arc, slice_id, size in slice_sizes:
        node, rank = arc, 0
        while rank < size:
            shard = owners[node % len(owners)]
            if run_length := min(size - rank, capacities[shard] - loads[shard]):
                runs.append(
                    (arc, slice_id, rank, rank + run_length, shard, loads[shard])
                )
                loads[shard] += run_length
            node, rank = node + 1, rank + run_length
    return runs


def _slice_arcs(
    df: DataFrame, arc_count: int, rows_per_task: int
) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Split arcs into task-sized slices. Return ``df`` with a ``slice`` column, and (arc, slice, row count) tuples."""
    arc_sizes = dict(df.groupBy("arc").count().collect())
    slices_per_arc = [
        max(1, math.ceil(arc_sizes.get(arc, 0) / rows_per_task))
        for arc in range(arc_count)
    ]
    slice_count = nested_literal(slices_per_arc, "array<int>")[F.col("arc")]
    unsplit_sizes = [
        (arc, 0, size) for arc, size in arc_sizes.items() if slices_per_arc[arc] == 1
    ]
    for salted_df in _candidate_slicings(df, slice_count):
        skewed_counts = (
            salted_df.filter(slice_count > 1).groupBy("arc", "slice").count()
        )
        split_sizes = (
            list(map(tuple, skewed_counts.collect()))
            if len(unsplit_sizes) < len(arc_sizes)
            else []
        )
        if all(size <= 2 * rows_per_task for _, _, size in split_sizes):
            break
    return salted_df, unsplit_sizes + split_sizes


def _candidate_slicings(df: DataFrame, slice_count: Column) -> Iterator[DataFrame]:
    """Yield ``df`` with a ``slice`` salt from increasingly costly strategies. The last splits even identical rows."""
    for hash_col in ("id_lot", "lot"):
        yield df.withColumn("slice", F.pmod(hash_col, slice_count))
    row_id_salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), slice_count)
    skewed_df = checkpoint(df.filter(slice_count > 1).withColumn("slice", row_id_salt))
    yield df.filter(slice_count == 1).withColumn("slice", F.lit(0)).union(skewed_df)


def _count_below(points: list[int], position: Column) -> Column:
    """Count the points less than ``position`` by binary search over a sorted array literal."""
    sorted_points = nested_literal(points, "array<bigint>")
    steps = nested_literal(
        [1 << power for power in reversed(range(len(points).bit_length()))],
        "array<int>",
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_points, acc + step - 1) < position, acc + step
        ).otherwise(acc),
    )
