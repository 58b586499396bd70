"""Size-bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.storage.scratch import checkpoint

MAX_LABELS = 1000
_HASH_RANGE = 1 << 53


def training_sample(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.RecordBatch:
    """Sample up to ``max_rows`` distinct rows of non-null ``label`` and ``text``, with up to ``max_bytes`` of text.

    Both limits are split equally across labels so that rare labels are represented. ``weight`` is the inverse of
    the sampling rate. Texts are never truncated. They are sampled and ordered by content hash, so the result is
    independent of ids and partitioning. Any text larger than its label's byte quota is excluded.
    """
    text_bytes = F.octet_length("text").cast("bigint")
    stats = labelled_df.groupBy("label").agg(
        F.approx_count_distinct("text", 0.02), F.avg(text_bytes)
    )
    stats = stats.limit(MAX_LABELS + 1).collect()
    if len(stats) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    row_quota, byte_quota = (
        limit / max(1, len(stats)) for limit in (max_rows, max_bytes)
    )
    rates = {
        label: min(1.0, row_quota / n, byte_quota / (n * max(avg_bytes, 1)))
        for label, n, avg_bytes in stats
    }
    rate = (
        F.create_map(*(F.lit(part) for entry in rates.items() for part in entry))[
            F.col("label")
        ]
        if rates
        else 1.0
    )

    unit_hash = F.pmod(F.xxhash64("text", "label"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    weighted_df = labelled_df.select(
        "label",
        "text",
        (unit_hash / rate).alias("turn"),
        (F.lit(1.0) / rate).alias("weight"),
    )
    sampled_df = checkpoint(
        weighted_df.filter((F.col("turn") < 1) & (text_bytes <= byte_quota)).distinct()
    )

    # The sampling rates meet the limits only in expectation. A cutoff on the scaled hash (`turn`) enforces them.
    top_rows = (
        sampled_df.select("turn", text_bytes.alias("size"))
        .orderBy("turn")
        .limit(max_rows)
        .toArrow()
        .sort_by("turn")
    )
    hashes_in_budget = top_rows["turn"].to_numpy()[
        np.cumsum(top_rows["size"].to_numpy()) <= max_bytes
    ]
    sample = (
        sampled_df.filter(F.col("turn") <= float(hashes_in_budget.max(initial=-1)))
        .toArrow()
        .sort_by("turn")
    )
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("label", "text", "weight")}
    )
