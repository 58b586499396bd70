"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory of the corpus tables. All stages except the last
preserve the input columns, including any extra ones. The first stage drops texts that are null or contain no
letters, and the second removes duplicate rows. Nulls in other columns are passed through, texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.decontamination import drop_contaminated
from chartsift.llm.language import drop_unidentified, train_language_model
from chartsift.llm.packing import pack_documents
from chartsift.llm.pii import redact_personal_data
from chartsift.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    read_table,
    tokenizer_path,
)
from chartsift.llm.simhash import drop_near_duplicates
from chartsift.storage.scratch import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identification model on the documents' own labels and drop the documents it rejects."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and adjust ``n_chars`` by the change in text length."""
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    n_chars = F.col("n_chars")
    length = F.coalesce(F.length("text"), F.lit(0))
    return redact_personal_data(
        docs.withColumn("n_chars", n_chars - length)
    ).withColumn("n_chars", n_chars + length)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack chunks of token IDs into training sequences."""
    return pack_documents(
        docs, tokenizer_path(), end_id=END_OF_DOCUMENT_ID, capacity=SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
