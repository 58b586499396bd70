"""Pack tokenized documents into training sequences by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
import itertools
import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.llm.arrays import (
    ROW_BYTES,
    binary_array,
    enumerate_groups,
    counts_to_offsets,
    rebatch_by_bytes,
)
from chartsift.llm.bundles import TableStats, explode_bundles
from chartsift.llm.documents import share, get_column_type, sanitize_text
from chartsift.llm.tokenizing import ID_TYPE, TextEncoder
from chartsift.operators.partitioning import core_count

_MIN_SPLIT_TOKENS = 64
_REBALANCE_ROUNDS = 12

# One bin of the packing: (total length, indexes of the items assigned to it).
Window = tuple[int, list[int]]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
    pool_bytes: int = 4 << 20,
    task_bytes: int = 48 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, split it into chunks and pack the chunks into sequences.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` (unique but not consecutive) and
    ``offset`` (in the sequence, without gaps). No sequence has more than ``capacity`` tokens.

    Documents are hash-partitioned into tasks of about ``task_bytes``, which mixes sources and spreads duplicates,
    then sorted within partitions so a retried task produces the same sequences. A task holds one pool of
    ``pool_bytes`` at a time. Documents are split only every ``capacity`` tokens, unless the pool's padding ratio
    would then exceed ``max_padding``.

    Null or empty text yields the single token ``end_id``. Rows with null or duplicate ids are each packed, and a
    heavily duplicated row is spread across tasks. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "lot", F.xxhash64("doc_id", "text")
    )
    stats = TableStats.take(
        texts, "lot", F.octet_length("text").cast("bigint") + ROW_BYTES, task_bytes
    )
    total_bytes = stats.total_bytes
    num_partitions = max(
        1,
        min(core_count(spark), 4 * total_bytes // pool_bytes),
        math.ceil(total_bytes / task_bytes),
    )
    encoder = share(spark, TextEncoder(tokenizer_file))
    end_token = np.array([end_id], ID_TYPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in rebatch_by_bytes(batches, pool_bytes):
            encoded = list(map(encoder.value.encode, pool["text"].to_pylist()))
            doc_tokens = np.fromiter(map(len, encoded), np.int64) + 1
            ids = np.concatenate(
                [part for text_ids in encoded for part in (text_ids, end_token)]
            )
            doc_idx, lengths, sequence_idx = plan_pool(
                doc_tokens, capacity, max_padding
            )
            chunk_offsets = counts_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(doc_idx),
                    "start": chunk_offsets[:-1]
                    - counts_to_offsets(doc_tokens)[doc_idx],
                    "length": lengths,
                    "ids": binary_array(ids, chunk_offsets),
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": next_sequence_id + sequence_idx,
                    "offset": _offsets_in_sequences(lengths, sequence_idx),
                }
            )
            next_sequence_id += int(sequence_idx.max()) + 1

    partitioned = stats.bundled(texts).repartition(
        num_partitions, F.col("lot").bitwiseXOR(F.col("bundle"))
    )
    return explode_bundles(partitioned.sortWithinPartitions("lot")).mapInArrow(
        pack_partition,
        f"doc_id {get_column_type(docs, 'doc_id')}, start bigint, length bigint, ids binary, doc_tokens bigint,"
        " sequence_id bigint, offset bigint",
    )


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and its chunk ``lengths`` in order."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_pool(
    doc_tokens: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, length and sequence index of every chunk, in input token order.

    Each full chunk of ``capacity`` tokens gets its own sequence, and the remainders are bin-packed together.
    If that needs too much padding, the remainders are split into progressively smaller chunks and repacked.
    """
    full_chunks, remainders = np.divmod(doc_tokens, capacity)
    max_sequences = math.ceil(doc_tokens.sum() / capacity / (1 - max_padding))
    max_length = capacity
    while True:
        doc_idx, chunk_idx = enumerate_groups(
            full_chunks + -(-remainders // max_length)
        )
        tail_idx = chunk_idx - full_chunks[doc_idx]
        lengths = np.where(
            tail_idx < 0,
            capacity,
            np.minimum(max_length, remainders[doc_idx] - tail_idx * max_length),
        )
        tail_chunks = np.flatnonzero(tail_idx >= 0)
        windows = fill_windows(lengths[tail_chunks].tolist(), capacity)
        if (
            full_chunks.sum() + len(windows) <= max_sequences
            or max_length <= _MIN_SPLIT_TOKENS
        ):
            break
        max_length //= 2

    sequence_idx = len(windows) + np.cumsum(tail_idx < 0) - 1
    for window_idx, members in enumerate(windows):
        sequence_idx[tail_chunks[members]] = window_idx
    return doc_idx, lengths, sequence_idx


def fill_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack the indexes of ``lengths`` into balanced windows, starting from the minimum window count.

    While any window exceeds ``capacity``, enough windows are added to hold the overflow and the overfull
    windows are rebalanced against them. The minimum increment doubles every few attempts, which bounds the
    number of attempts on inputs that pack poorly.
    """
    windows = differencing_partition(lengths, math.ceil(sum(lengths) / capacity))
    for attempt in itertools.count():
        windows = _rebalance_windows(windows, lengths, capacity)
        overflow = sum(max(0, total - capacity) for total, _ in windows)
        if not overflow:
            break
        windows += [(0, [])] * max(math.ceil(overflow / capacity), 1 << attempt // 4)
    return [members for _, members in windows if members]


def differencing_partition(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Split the indexes of ``lengths`` into at most ``num_windows`` windows with near-equal totals.

    Every length starts as a partial partition with one non-empty window. The two partitions with the largest
    spread (max total minus min total) are merged so that their imbalances offset each other: the largest window
    of one is paired with the smallest of the other, and so on (Karmarkar and Karp, "The differencing method of set
    partitioning", 1982). A partition is a heap of its non-empty windows, so merge cost scales with the smaller side.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_total, windows = heapq.heappop(partitions)
        _, _, other_max_total, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        num_empty = min(num_windows - len(windows), len(other_windows))
        smallest = [(0, [])] * num_empty + [
            heapq.heappop(windows) for _ in range(len(other_windows) - num_empty)
        ]
        max_total = max(max_total, other_max_total)
        for (total, members), (other_total, other_members) in zip(
            smallest, sorted(other_windows, reverse=True)
        ):
            heapq.heappush(windows, (total + other_total, members + other_members))
            max_total = max(max_total, total + other_total)
        min_total = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(
            partitions, (min_total - max_total, tiebreaker, max_total, windows)
        )
    return partitions[0][3] if partitions else []


def _rebalance_windows(
    windows: list[Window], lengths: Sequence[int], capacity: int
) -> list[Window]:
    """Pair each overfull window with one within capacity and re-split the pair if that improves its balance.

    Multiway differencing tends to give all windows the same number of members. Two-way differencing does not.
    """
    for round_idx in range(_REBALANCE_ROUNDS):
        windows.sort()
        num_within_capacity = bisect_right(
            windows, capacity, key=lambda window: window[0]
        )
        for i in range(min(num_within_capacity, len(windows) - num_within_capacity)):
            low = (i + round_idx * round_idx) % num_within_capacity
            high = -1 - i
            members = windows[low][1] + windows[high][1]
            halves = differencing_partition([lengths[member] for member in members], 2)
            if max(halves)[0] < windows[high][0]:
                windows[low], windows[high] = (
                    (total, [members[j] for j in half]) for total, half in halves
                )
    return windows


def _offsets_in_sequences(lengths: np.ndarray, sequence_idx: np.ndarray) -> np.ndarray:
    order = np.argsort(sequence_idx, kind="stable")
    prefix_sums = counts_to_offsets(lengths[order])[:-1]
    offsets = np.empty_like(prefix_sums)
    offsets[order] = (
        prefix_sums
        - prefix_sums[np.searchsorted(sequence_idx[order], sequence_idx[order])]
    )
    return offsets
