"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.llm.documents import identity
from chartsift.llm.positional_index import PositionalIndex
from chartsift.operators.joins import with_bloom_filter_flag
from chartsift.operators.partitioning import fits_broadcast
from chartsift.storage.scratch import checkpoint


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, *, window: int = 10, slop: int = 2
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark, using n-grams of ``window`` words.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches), ``item_ids`` (sorted distinct ids
    of items with an exact match), ``n_near`` (words covered by matches with up to ``slop`` intervening words) and
    ``matches`` (a sorted array of structs with ``start``, ``end``, ``item_id`` and ``exact``).

    Null text is treated as empty in both inputs. Documents with null or duplicate ids each produce an output row.
    Items that share an id count once, and an item with a null id contributes to the word counts but is omitted
    from ``item_ids``. Other columns are ignored. An empty corpus returns no rows, and an empty benchmark produces
    no matches.
    """
    hits = index.search(benchmark, window=window, slop=slop)
    sorted_matches = F.sort_array(
        F.collect_set(F.struct("start", "end", "item_id", "exact"))
    )
    matches_by_doc = hits.groupBy("segment", "number").agg(
        sorted_matches.alias("matches")
    )

    matches = F.coalesce("matches", F.array())
    exact_matches = F.filter(matches, lambda match: match["exact"])
    return (
        index.documents()
        .join(matches_by_doc, ["segment", "number"], "left")
        .select(
            "doc_id",
            "n_words",
            _count_covered_words(exact_matches).alias("n_hit"),
            F.sort_array(
                F.array_distinct(F.array_compact(exact_matches["item_id"]))
            ).alias("item_ids"),
            _count_covered_words(matches).alias("n_near"),
            matches.alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram, preserving all columns; see ``measure_contamination``.

    If the contaminated ids are small enough to broadcast, no text is shuffled. Otherwise a Bloom filter of those
    ids passes most rows map-side, and only possible matches are shuffled for an exact anti join.
    """
    index = PositionalIndex.build(docs.select(identity().alias("doc_id"), "text"))
    contaminated_ids = checkpoint(
        index.search(benchmark, window=window, slop=slop).select("doc_id").distinct()
    )
    keyed_docs = docs.select(identity().alias("doc_id"), F.struct("*").alias("row"))
    if fits_broadcast(docs.sparkSession, contaminated_ids.count()):
        return keyed_docs.join(
            contaminated_ids.hint("broadcast"), "doc_id", "left_anti"
        ).select("row.*")
    flagged_docs = with_bloom_filter_flag(
        keyed_docs, "suspect", F.col("doc_id"), contaminated_ids
    )
    false_positives = flagged_docs.filter("suspect").join(
        contaminated_ids, "doc_id", "left_anti"
    )
    return flagged_docs.filter("not suspect").union(false_positives).select("row.*")


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. The spans must be sorted by start."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(
            word_count.cast("bigint").alias("words"),
            max_end.cast("bigint").alias("reach"),
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["words"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["words"]
