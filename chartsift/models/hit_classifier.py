"""Classify hits as affirmed, negated, about someone else or template text, using chart review labels."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.expressions import let
from chartsift.models import training
from chartsift.operators.hits import annotate
from chartsift.operators.partitioning import repartition_if_small
from chartsift.schema import ENCOUNTER_COL, ASSERTION_STATUSES
from chartsift.sources.warehouse import Warehouse
from chartsift.storage import files
from chartsift.storage.outputs import write_parquet
from chartsift.storage.scratch import resolve_output_dir

# Characters of context shown on each side of a hit during chart review.
REVIEW_CONTEXT = 40

_PASSAGE_COLUMNS = ("precontext", "capture", "postcontext")
_FEATURE_COUNT = 1 << 14


def classify_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 4, 1),
) -> DataFrame:
    """Train on passages reviewed before ``cutoff`` and return predictions for all reviewed passages.

    The model is saved to ``model``, and predictions for all hits in the index notes are written to ``index_hits``.
    """
    warehouse = Warehouse(spark, data_dir)
    reviews = warehouse.table("hit_reviews").withColumn(
        "fold", training.fold("reviewed_on", cutoff)
    )
    model = train_classifier(reviews.filter(F.col("fold") == "train"))

    hits = annotate(
        warehouse.index_notes(),
        warehouse.rule_book(labels=False),
        context=REVIEW_CONTEXT,
    )
    predictions = classify(
        hits.select("note_id", ENCOUNTER_COL, "rule_id", "hit_pos", *_PASSAGE_COLUMNS),
        model,
    )
    output_path = resolve_output_dir(spark, out_dir, "hit-classifier")
    if model:
        model.save(files.join(output_path, "model"))
    write_parquet(predictions, files.join(output_path, "index_hits"))
    return classify(reviews, model).select(
        "review_id", "fold", "verdict", "predicted", "affirmed_score"
    )


def train_classifier(reviews: DataFrame) -> LogisticRegressionModel | None:
    """Fit a multinomial logistic regression on valid verdicts, or return None with fewer than two classes."""
    label_index = (
        F.array_position(F.lit(list(ASSERTION_STATUSES)), F.col("verdict")) - 1
    )
    examples = reviews.select(*_PASSAGE_COLUMNS, label_index.alias("label")).filter(
        F.col("label") >= 0
    )
    if not training.has_two_classes(examples, "label"):
        return None
    estimator = LogisticRegression(
        family="multinomial", regParam=0.05, maxIter=25, tol=1e-3
    )
    return estimator.fit(_with_features(repartition_if_small(examples)))


def classify(passages: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add the ``predicted`` verdict and ``affirmed_score``, the probability of the ``affirmed`` class.

    If ``model`` is None, fall back to the rule-based behaviour: every hit is ``affirmed``, with a score of 0.5.
    """
    if model is None:
        score = F.lit(training.DEFAULT_SCORE)
        return passages.withColumns(
            {"predicted": F.lit("affirmed"), "affirmed_score": score}
        )
    return model.transform(_with_features(passages)).select(
        *passages.columns,
        F.lit(list(ASSERTION_STATUSES))[F.col("prediction").cast("int")].alias(
            "predicted"
        ),
        training.class_probability(ASSERTION_STATUSES.index("affirmed")).alias(
            "affirmed_score"
        ),
    )


def _with_features(passages: DataFrame) -> DataFrame:
    """Add hashed bag-of-words features from each hit's sentence, tagged by position relative to the hit."""
    before, capture, after = (F.coalesce(name, F.lit("")) for name in _PASSAGE_COLUMNS)
    left_tokens = _tokenize(F.substring_index(before, ".", -1))
    right_tokens = _tokenize(F.substring_index(after, ".", 1))
    tagged_tokens = F.concat(
        _tag_tokens(left_tokens, "before", -1),
        _tag_tokens(_tokenize(capture), "capture", 1),
        _tag_tokens(right_tokens, "after", 1),
    )
    hashing_tf = HashingTF(
        inputCol="cues", outputCol="features", numFeatures=_FEATURE_COUNT, binary=True
    )
    return hashing_tf.transform(passages.withColumn("cues", tagged_tokens))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\p{L}+|[^\w\s]"), 0)


def _tag_tokens(tokens: Column, prefix: str, nearest_index: int) -> Column:
    def add_tags(words: Column) -> Column:
        nearest_token = F.concat_ws(
            ":",
            F.lit(f"{prefix}-nearest"),
            F.try_element_at(words, F.lit(nearest_index)),
        )
        return F.array_append(
            F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word)),
            nearest_token,
        )

    return let(tokens, add_tags)
