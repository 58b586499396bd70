"""Positional inverted index with phrase and proximity search.

The corpus is split into *segments* of bounded size. Word positions run consecutively across all documents in a
segment, and each term has one row with its sorted positions. Posting lists are therefore bounded by the segment
size, even for very frequent terms, and every segment can be searched independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.arrays import (
    Words,
    binary_array,
    counts_to_offsets,
    raw_bytes,
    rebatch_by_bytes,
)
from chartsift.llm.documents import select_texts, get_column_type, sanitize_text
from chartsift.llm.posting_lists import POSITION_TYPE, PostingLists, find_windows
from chartsift.operators.joins import lookup_join
from chartsift.storage.scratch import checkpoint, checkpoint_to_parquet

# Sentinel term that cannot collide with a word. Its row lists a segment's documents or a query block's items.
_DIRECTORY = ""
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings. Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        segment_bytes: int = 16 << 20,
    ) -> PositionalIndex:
        """Index every word of every row without a shuffle, and write the postings as Parquet to a new folder."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                rebatch_by_bytes(batches, segment_bytes), first_segment_id
            ):
                yield _build_postings(segment_id, batch)

        entry_type = (
            f"struct<doc_id: {get_column_type(docs, 'doc_id')}, n_words: bigint>"
        )
        schema = f"segment bigint, term string, positions binary, documents array<{entry_type}>"
        return cls(
            checkpoint_to_parquet(
                select_texts(docs).mapInArrow(index_partition, schema),
                "postings",
                folder,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        """Load an existing index so it can be searched without rereading the corpus."""
        return cls(spark.read.parquet(str(folder)))

    def documents(self) -> DataFrame:
        """Return each indexed row's ``segment``, ``number`` (index in the segment), ``doc_id`` and ``n_words``."""
        entries = self.postings.select(
            "segment", F.posexplode("documents").alias("number", "entry")
        )
        return entries.select("segment", "number", "entry.*")

    def search(
        self,
        items: DataFrame,
        *,
        window: int,
        slop: int = 0,
        block_words: int = 250_000,
    ) -> DataFrame:
        """Find where any ``window`` consecutive words of a query item (``item_id``, ``text``) occur in a document.

        A shorter, non-empty item is treated as a single window. A match is ``exact`` if the words are
        contiguous; otherwise they appear in order with at most ``slop`` other words among them. Overlapping matches
        with the same item and ``exact`` flag are merged. Returns ``segment``, ``number``, ``doc_id``, ``item_id``,
        ``exact``, and ``start`` and ``end`` (exclusive) as word offsets in the document.

        Only the postings of the query terms are shuffled. They are joined to the items in blocks of about
        ``block_words``, so a task holds one segment's posting lists and one query block.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive, and slop must not be negative")
        queries, num_occurrences = _query_postings(items, block_words)
        matched_postings = lookup_join(
            self.postings, queries, num_occurrences, "term", ["segment"]
        )

        def search_segment(group: pa.Table) -> pa.Table:
            return _search_segment(group, window, slop)

        schema = (
            f"segment bigint, number int, doc_id {get_column_type(self.documents(), 'doc_id')},"
            f" item_id {get_column_type(items, 'item_id')}, exact boolean, start bigint, end bigint"
        )
        return matched_postings.groupBy("segment", "block").applyInArrow(
            search_segment, schema
        )


def _build_postings(segment_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    encoded = words.as_strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    keys = term_ids.astype(np.int64) << 32
    keys |= np.arange(len(term_ids))
    keys.sort()

    entries = pa.StructArray.from_arrays(
        [batch["doc_id"], np.diff(words.text_offsets)], ["doc_id", "n_words"]
    )
    num_rows = len(encoded.dictionary) + 1
    return pa.record_batch(
        {
            "segment": np.full(num_rows, segment_id),
            "term": pa.concat_arrays([encoded.dictionary, pa.array([_DIRECTORY])]),
            "positions": binary_array(
                keys.astype(POSITION_TYPE),
                counts_to_offsets(np.bincount(term_ids, minlength=num_rows)),
            ),
            "documents": pa.ListArray.from_arrays(
                np.append(np.zeros(num_rows), len(entries)).astype(np.int32), entries
            ),
        }
    )


def _query_postings(items: DataFrame, block_words: int) -> tuple[DataFrame, int]:
    """Return the items' term occurrences (``uses``) grouped by ``block`` and ``term``, and their total count.

    The directory sentinel is appended to each item, so its position equals the item's length.
    """
    lowercased = F.translate(sanitize_text(), _CAPITALS, _CAPITALS.lower())
    tokenized = items.select(
        "item_id", F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")
    )
    distinct_items = checkpoint(tokenized.filter(F.size("words") > 0).distinct())
    num_occurrences = distinct_items.agg(F.sum(F.size("words") + 1)).first()[0] or 0

    exploded = distinct_items.withColumn("item", F.xxhash64("item_id", "words")).select(
        "item",
        "item_id",
        F.posexplode(F.array_append("words", _DIRECTORY)).alias("place", "term"),
    )
    block = F.pmod("item", F.lit(max(1, math.ceil(num_occurrences / block_words))))
    occurrence = F.struct(
        "item",
        "place",
        F.when(F.col("term") == _DIRECTORY, F.col("item_id")).alias("item_id"),
    )
    return (
        exploded.groupBy(block.alias("block"), "term").agg(
            F.collect_list(occurrence).alias("uses")
        ),
        num_occurrences,
    )


def _search_segment(group: pa.Table, window: int, slop: int) -> pa.Table:
    directory_idx = pc.index(group["term"], _DIRECTORY).as_py()
    documents = group["documents"][directory_idx].values
    items = group["uses"][directory_idx].values.sort(by="item")
    document_offsets = counts_to_offsets(documents.field("n_words").to_numpy())
    item_offsets = counts_to_offsets(items.field("place").to_numpy() + 1)

    # Encode each item's terms as row indexes into this group; -1 marks a term missing from the segment.
    query_postings = group["uses"].combine_chunks()
    occurrences = query_postings.flatten()
    item_idx = np.searchsorted(
        items.field("item").to_numpy(), occurrences.field("item").to_numpy()
    )
    terms = np.full(item_offsets[-1], -1, np.int32)
    terms[item_offsets[item_idx] + occurrences.field("place").to_numpy()] = (
        pc.list_parent_indices(query_postings).to_numpy()
    )

    data, offsets = raw_bytes(group["positions"].combine_chunks())
    postings = PostingLists(
        data.view(POSITION_TYPE), offsets // POSITION_TYPE.itemsize, document_offsets
    )
    item, exact, start, end = find_windows(
        postings, terms, item_offsets[:-1], np.diff(item_offsets) - 1, window, slop
    ).T
    doc_idx = postings.document_of(start)
    return pa.table(
        {
            "segment": np.full(len(start), group["segment"][0].as_py()),
            "number": doc_idx.astype(np.int32),
            "doc_id": documents.field("doc_id").take(doc_idx),
            "item_id": items.field("item_id").take(item),
            "exact": exact.astype(bool),
            "start": start - document_offsets[doc_idx],
            "end": end - document_offsets[doc_idx],
        }
    )
