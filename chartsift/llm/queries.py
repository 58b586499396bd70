"""Queries that run each corpus operator on a full table and return compact, auditable results.

``corpus_dir`` contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.capture_index import index_captures
from chartsift.llm.decontamination import measure_contamination
from chartsift.llm.language import identify_languages, train_language_model
from chartsift.llm.licenses import scan_licenses
from chartsift.llm.packing import pack_documents
from chartsift.llm.pii import find_personal_data
from chartsift.llm.positional_index import PositionalIndex
from chartsift.llm.quality_classifier import grade_documents, train_ordinal_model
from chartsift.llm.quality_rules import score_quality
from chartsift.llm.sharding import assign_shards
from chartsift.llm.simhash import near_duplicate_groups
from chartsift.llm.warc import read_archives, write_archives
from chartsift.operators.joins import lookup_join, bloom_filter_by_keys
from chartsift.storage import files

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
SHARDS = 40
TOXIC, JUNK, CLEAN = 0, 1, 2
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(files.join(corpus_dir, f"{table_name}.parquet"))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the standard tokenizer's path under ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    docs = read_table(spark, corpus_dir, "documents")
    chunks = pack_documents(
        docs,
        tokenizer_path(tokenizer_dir),
        end_id=END_OF_DOCUMENT_ID,
        capacity=SEQUENCE_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Row counts of the 40 shards differ by at most one."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return assign_shards(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_captures(
    spark: SparkSession, corpus_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each capture's position in the merged index."""
    archive_dir = write_archives(
        read_table(spark, corpus_dir, "pages"), out_dir, min_revisit_bytes=100
    )
    return index_captures(read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "position",
        "capture_no",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document. The 25% marked ``held_out`` are excluded from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "rejected",
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarise the matching items."""
    index = PositionalIndex.build(read_table(spark, corpus_dir, "documents"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(
        index, read_table(spark, corpus_dir, "benchmark"), window=10, slop=2
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def quality_grades(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's expected grade (0 toxic, 1 junk, 2 clean) and mark it kept if most likely clean.

    Training grades come from ``labels``. A document with multiple grades gets the lowest. It is left unlabelled
    if null labels make its grade ambiguous.
    """
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    non_toxic = F.col("toxic") == 0
    quality = F.col("quality")
    grade = (
        F.when(~non_toxic, TOXIC)
        .when(non_toxic & (quality == 0), JUNK)
        .when(non_toxic & (quality == 1), CLEAN)
    )
    grades = labels.groupBy("doc_id").agg(F.min(grade).alias("grade"))
    # Pre-filter so that only labelled documents' text is shuffled if the grades table is too large to broadcast.
    candidates = bloom_filter_by_keys(
        docs.select("doc_id", "text"), F.col("doc_id"), labels.select("doc_id")
    )
    train_df = lookup_join(
        candidates.dropna(subset="doc_id"), grades, labels.count(), "doc_id", ["text"]
    )
    return grade_documents(docs, train_ordinal_model(train_df), min_grade=CLEAN)


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document. The base columns cover only the three pinned phrases."""
    pinned = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(pinned).cast("bigint").alias("n_base"),
        F.array_min(pinned["start"]).alias("first_word"),
        F.array_max(pinned["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(pinned["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents kept by the voting rules, always rejecting those under 20 words or over 30% repeated words."""
    scored_df, _ = score_quality(read_table(spark, corpus_dir, "documents"))
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    return scored_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "quality",
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
