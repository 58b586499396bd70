"""A sorted index of archived captures, built by an external merge of locally sorted runs."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartsift.llm.arrays import enumerate_groups, rebatch_by_bytes
from chartsift.operators.partitioning import core_count
from chartsift.storage.scratch import checkpoint_to_parquet

# The regex groups are host, non-default port, path and query.
_URL = (
    r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::(?:80|443)|(:\d+))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)
_SAMPLES_PER_RANGE = 32


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as ``org,example,blog)/post?a=1&b=2``.

    Case, scheme, user info, a leading ``www``, a default port, a trailing slash, the fragment and query
    parameter order are ignored. A URL without a host is only lowercased, and null becomes an empty string.
    """
    url = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        F.regexp_extract(url, _URL, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        F.concat_ws("?", F.btrim(path, F.lit("/")), F.nullif(sorted_query, F.lit(""))),
    )
    return F.when(host != "", key).otherwise(url)


def index_captures(
    records_df: DataFrame, *, run_bytes: int = 32 << 20, range_rows: int = 250_000
) -> DataFrame:
    """Index the records from ``read_archives`` by ``url_key`` and ``timestamp``, dropping their payloads.

    ``position`` is a capture's row number in the whole index and ``capture_no`` its row number within its URL
    key, both zero-based. Ties within the same second are broken by record id, file and offset.

    Each task sorts its captures into runs with ``run_bytes`` of keys and splits the runs at sampled keys. The
    slices of each key range, about ``range_rows`` captures, are shuffled to one task and merged with a loser
    tree. Ranges are split on the full sort key, so even a single URL's captures can span many tasks. Only sampled
    keys and counts, a few per range, are collected to the driver.

    A null URL or date sorts first, duplicate records each get their own position, input columns named like the
    four new ones are replaced, and empty input produces an empty index.
    """
    entries_df = records_df.drop("payload", "position", "capture_no").withColumns(
        {
            "url_key": url_key(F.col("url")),
            "timestamp": F.rpad(
                F.regexp_replace(F.coalesce("date", F.lit("")), r"\D", ""), 14, "0"
            ),
        }
    )
    sort_key = F.concat_ws(
        " ",
        "url_key",
        "timestamp",
        "record_id",
        "file",
        F.lpad(F.col("offset").cast("string"), 19, "0"),
    )
    keyed_df = checkpoint_to_parquet(
        entries_df.select(sort_key.alias("text"), F.struct("*").alias("entry")),
        "captures",
    )
    split_keys = _compute_range_boundaries(keyed_df, range_rows)

    run_schema = f"range int, size bigint, continued bigint, run array<{keyed_df.schema.simpleString()}>"
    runs_df = checkpoint_to_parquet(
        keyed_df.mapInArrow(
            lambda batches: _build_sorted_runs(batches, split_keys, run_bytes),
            run_schema,
        ),
        "capture-runs",
    )
    totals = {
        row[0]: row[1:]
        for row in runs_df.groupBy("range")
        .agg(F.sum("size"), F.sum("continued"))
        .collect()
    }
    range_offsets = _compute_range_offsets(split_keys, totals)

    def merge_runs(group_key: tuple[pa.Scalar], slices: pa.Table) -> pa.Table:
        return _merge_range(
            slices["run"].combine_chunks(), *range_offsets[group_key[0].as_py()]
        )

    schema = (
        StructType(keyed_df.schema["entry"].dataType.fields[:])
        .add("position", "long")
        .add("capture_no", "long")
    )
    return (
        runs_df.select("range", "run").groupBy("range").applyInArrow(merge_runs, schema)
    )


def loser_tree_merge(keys: Sequence, offsets: Sequence[int]) -> Iterator[int]:
    """Yield the indices of ``keys`` in sorted order. Each run ``keys[offsets[i]:offsets[i + 1]]`` must be sorted.

    The runs are the leaves of a tournament tree whose internal nodes store the loser of each comparison. When the
    winning run advances to its next key, only the nodes on its path to the root are updated, one comparison per
    level. The merge is stable: for equal keys, the earlier run comes first.
    """
    num_runs = len(offsets) - 1
    heads, ends = list(offsets[:-1]), offsets[1:]

    def peek(run: int) -> tuple:
        return (
            (False, keys[heads[run]], run)
            if heads[run] < ends[run]
            else (True, None, run)
        )

    winners = [None] * num_runs + [peek(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        run = winner[2]
        yield heads[run]
        heads[run] += 1
        winner, node = peek(run), (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _compute_range_boundaries(keyed_df: DataFrame, range_rows: int) -> list[str]:
    """Sample the sort keys and return the lower bound of each range after the first."""
    num_rows = keyed_df.count()
    num_ranges = max(
        core_count(keyed_df.sparkSession), math.ceil(num_rows / range_rows)
    )
    sample_modulus = max(1, num_rows // (num_ranges * _SAMPLES_PER_RANGE))
    sample_df = (
        keyed_df.select("text")
        .filter(F.pmod(F.xxhash64("text"), F.lit(sample_modulus)) == 0)
        .distinct()
    )
    keys = sorted(key for (key,) in sample_df.collect())
    return (
        sorted({keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)})
        if keys
        else []
    )


def _extract_url_key(sort_key: str) -> str:
    return sort_key.partition(" ")[0]


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], split_keys: list[str], run_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per sorted run and range. ``continued`` counts its captures of the URL that starts the next range."""
    for batch in rebatch_by_bytes(batches, run_bytes):
        run = batch.sort_by("text")
        keys = run["text"].to_pylist()
        offsets = np.array(
            [0, *(bisect_left(keys, split_key) for split_key in split_keys), len(keys)]
        )
        url_starts = [
            *(
                bisect_left(keys, _extract_url_key(split_key))
                for split_key in split_keys
            ),
            len(keys),
        ]
        slices = {
            "range": np.arange(len(offsets) - 1, dtype=np.int32),
            "size": np.diff(offsets),
            "continued": offsets[1:] - np.maximum(url_starts, offsets[:-1]),
            "run": pa.ListArray.from_arrays(
                offsets.astype(np.int32), run.to_struct_array()
            ),
        }
        yield pa.record_batch(slices).filter(slices["size"] > 0)


def _compute_range_offsets(
    split_keys: list[str], totals: dict[int, tuple[int, int]]
) -> list[tuple[int, str | None, int]]:
    """Return each range's start position, its lower bound's URL key, and that key's capture count in earlier ranges."""
    range_offsets = [(0, None, 0)]
    for range_id, split_key in enumerate(split_keys):
        (position, prev_url, capture_offset), (size, continued) = range_offsets[
            -1
        ], totals.get(range_id, (0, 0))
        url = _extract_url_key(split_key)
        range_offsets.append(
            (
                position + size,
                url,
                continued + (capture_offset if url == prev_url else 0),
            )
        )
    return range_offsets


def _merge_range(
    runs: pa.ListArray,
    start_position: int,
    boundary_url: str | None,
    capture_offset: int,
) -> pa.Table:
    captures = runs.flatten()
    offsets = runs.offsets.to_numpy()
    sort_indices = list(
        loser_tree_merge(
            captures.field("text").to_pylist(), (offsets - offsets[0]).tolist()
        )
    )
    merged = pa.Table.from_struct_array(captures.field("entry").take(sort_indices))

    url_groups = pc.run_end_encode(merged["url_key"].combine_chunks())
    group_ids, capture_no = enumerate_groups(
        np.diff(url_groups.run_ends.to_numpy(), prepend=0)
    )
    if url_groups.values[0].as_py() == boundary_url:
        capture_no[group_ids == 0] += capture_offset
    merged = merged.append_column(
        "position", pa.array(start_position + np.arange(len(merged)))
    )
    return merged.append_column("capture_no", pa.array(capture_no))
