"""Bag-of-words risk model on note text, used to rank encounters that no rule matches."""

from __future__ import annotations

import json
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.models import training
from chartsift.operators.cohort import cohort_ids
from chartsift.operators.history import index_encounter
from chartsift.operators.hits import with_findings
from chartsift.rules import RuleBook
from chartsift.schema import ENCOUNTER_COL, TEXT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage import files
from chartsift.storage.outputs import run_concurrently, write_csv
from chartsift.storage.scratch import checkpoint, resolve_output_dir

_WORD = r"\p{L}{2,}"
_WORD_CODES = 1 << 17
_FEATURE_COUNT = 1 << 14


def predict_outcome_from_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = training.OUTCOME_CUTOFF,
) -> DataFrame:
    """Predict a risk ``score`` for each dated index encounter from the words in its index and historical notes.

    Saves the ``model``, which expects the output of ``with_word_features``, and a ``report.json``. Encounters
    outside the cohort are written to ``review_list`` in descending score order. If the training data before the
    cutoff does not contain both outcomes, no model is fitted and every score is 0.5.
    """
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    cohort_members = cohort_ids(warehouse.index_notes(), rule_book).withColumn(
        "in_cohort", F.lit(True)
    )
    encounters = (
        encounter_words(warehouse.all_notes(), rule_book)
        .join(
            warehouse.index_notes().select(ENCOUNTER_COL).distinct(),
            ENCOUNTER_COL,
            "right",
        )
        .join(cohort_members, ENCOUNTER_COL, "left")
        .fillna(False)
    )
    cases = checkpoint(training.with_outcomes(encounters, warehouse, cutoff))

    train_df = training.training_cases(cases)
    score = F.lit(training.DEFAULT_SCORE)
    output_path = resolve_output_dir(spark, out_dir, "text-model")
    if training.has_two_classes(train_df, "needed_care"):
        model_params = {
            "regParam": 0.03,
            "standardization": False,
            "maxIter": 25,
            "tol": 1e-4,
        }
        model = LogisticRegression(labelCol="needed_care", **model_params).fit(
            with_word_features(train_df)
        )
        model.save(files.join(output_path, "model"))
        cases = model.transform(with_word_features(cases))
        score = training.class_probability(1)

    scored = checkpoint(
        cases.select(
            ENCOUNTER_COL, "in_cohort", "fold", "needed_care", score.alias("score")
        )
    )
    review_df = (
        scored.filter(~F.col("in_cohort"))
        .select(ENCOUNTER_COL, "score")
        .orderBy(F.desc("score"), ENCOUNTER_COL)
    )
    auc, _ = run_concurrently(
        spark,
        [
            lambda: training.held_out_auc(scored),
            lambda: write_csv(review_df, files.join(output_path, "review_list")),
        ],
    )
    files.write_text_atomically(
        spark, output_path, "report.json", json.dumps({"test_auc": auc})
    )
    return scored


def encounter_words(notes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Collect the distinct ``words`` in each index encounter's cleaned notes from both extracts.

    Words are hashed into a fixed number of buckets, which bounds the array size for any encounter.
    """
    words = F.regexp_extract_all(F.lower(TEXT_COL), F.lit(_WORD), 0)
    word_hashes = F.array_distinct(
        F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(_WORD_CODES)))
    )
    hashed_notes = with_findings(notes, rule_book, "codes", word_hashes)
    pairs = hashed_notes.select(
        index_encounter().alias(ENCOUNTER_COL), F.explode("codes").alias("code")
    ).distinct()
    return pairs.groupBy(ENCOUNTER_COL).agg(F.collect_list("code").alias("words"))


def with_word_features(encounters: DataFrame) -> DataFrame:
    """Add ``features``, a sparse binary bag-of-words vector for each encounter."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_FEATURE_COUNT, binary=True
    )
    return hashing_tf.transform(
        encounters.withColumn("words", F.coalesce("words", F.array()))
    )
