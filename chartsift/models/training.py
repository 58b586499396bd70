"""Training and evaluation helpers shared by the supervised jobs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.schema import ENCOUNTER_COL
from chartsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Outcome models are trained on encounters before this date and tested on the rest.
OUTCOME_CUTOFF = date(2024, 3, 1)
# Fallback score for every case when no model can be fitted.
DEFAULT_SCORE = 0.5


def fold(date_col: str, cutoff: date) -> Column:
    """Assign ``train`` before the cutoff and ``test`` otherwise. A time-based split mirrors production use."""
    return F.when(F.col(date_col) < cutoff, "train").otherwise("test").alias("fold")


def with_outcomes(cases: DataFrame, warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Keep cases with an encounter date and add ``fold`` and ``needed_care`` (null if unknown)."""
    folds = (
        warehouse.table("encounters")
        .filter(F.col("enc_date").isNotNull())
        .select(ENCOUNTER_COL, fold("enc_date", cutoff))
    )
    return cases.join(folds, ENCOUNTER_COL).join(
        warehouse.table("encounter_outcomes"), ENCOUNTER_COL, "left"
    )


def training_cases(cases: DataFrame) -> DataFrame:
    """Return training-fold rows with a known outcome. To avoid leakage, fit models only on these rows."""
    return cases.filter((F.col("fold") == "train") & F.col("needed_care").isNotNull())


def has_two_classes(train_df: DataFrame, label_col: str) -> bool:
    """Check for at least two classes and log a warning otherwise, in which case jobs do not fit or save a model."""
    if train_df.agg(F.min(label_col) < F.max(label_col)).first()[0]:
        return True
    log.warning(
        "The training rows do not have two different classes, so every score is %s",
        DEFAULT_SCORE,
    )
    return False


def class_probability(class_index: int) -> Column:
    return vector_to_array(F.col("probability"))[class_index]


def held_out_auc(scored: DataFrame) -> float | None:
    """Log and return the ROC AUC on the test fold, or return ``None`` if either outcome is missing from it."""
    test_df = scored.filter(
        (F.col("fold") == "test") & F.col("needed_care").isNotNull()
    )
    if test_df.agg(F.min("needed_care") < F.max("needed_care")).first()[0] is not True:
        log.warning("The test fold lacks an outcome, so the model cannot be evaluated")
        return None
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="needed_care"
    ).evaluate(test_df)
    log.info("Area under the ROC curve on the test fold: %.3f", auc)
    return auc
