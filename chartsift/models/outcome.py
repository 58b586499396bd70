"""Risk models that predict future need for specialist care from the feature tables."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.models import training
from chartsift.operators.cohort import Cohort
from chartsift.operators.features import FeatureTables, build_features
from chartsift.operators.frames import create_local_table
from chartsift.operators.profiles import multi_hot_encode, count_outcome_profiles
from chartsift.schema import ENCOUNTER_COL, LABEL_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage import files
from chartsift.storage.scratch import checkpoint, resolve_output_dir

_WEIGHT_COLUMNS = "feature string, cases bigint, odds_ratio double"
_RECENT_DAYS = 90


def fit_outcome_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Fit and save a logistic regression on multi-hot encoded history labels, and return its odds ratios.

    The model minimises the mean log loss plus ``l2_penalty`` times the sum of squared weights. If either
    outcome class is absent, no model is saved and the result is empty.
    """
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    label_names = rule_book.label_names
    cohort = Cohort.find(warehouse.index_notes(), rule_book)
    # Collapse encounters with the same labels and outcome into one weighted example to keep iterations cheap.
    examples = checkpoint(
        count_outcome_profiles(
            cohort,
            warehouse.historical_notes(),
            warehouse.table("encounter_outcomes"),
            rule_book,
        )
    )
    label_count_exprs = [
        F.sum(F.array_contains("labels", name).cast("int") * F.col("cases"))
        for name in label_names
    ]
    total, positives, *label_counts = examples.agg(
        F.sum("cases"), F.expr("sum(needed_care * cases)"), *label_count_exprs
    ).first()
    if not positives or positives == total:
        return create_local_table(spark, [], _WEIGHT_COLUMNS)

    estimator = LogisticRegression(
        labelCol="needed_care",
        weightCol="cases",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-12,
        maxIter=500,
    )
    model = estimator.fit(
        examples.withColumn(
            "features", array_to_vector(multi_hot_encode("labels", label_names))
        )
    )
    output_path = resolve_output_dir(spark, out_dir, "outcome-weights")
    model.save(files.join(output_path, "model"))
    files.write_text_atomically(
        spark, output_path, "report.json", json.dumps({"features": label_names})
    )

    weights = [
        *zip(label_names, label_counts, model.coefficients.toArray()),
        ("intercept", total, model.intercept),
    ]
    rows = [
        {"feature": name, "cases": count, "odds_ratio": math.exp(weight)}
        for name, count, weight in weights
    ]
    return create_local_table(spark, rows, _WEIGHT_COLUMNS)


def predict_encounter_outcome(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = training.OUTCOME_CUTOFF,
) -> DataFrame:
    """Train on cohort encounters before ``cutoff`` and return a risk ``score`` for every dated cohort encounter.

    The model is saved and reloaded before scoring. ``report.json`` records the feature names and the ROC AUC
    on the later, held-out encounters. If either outcome class is absent before the cutoff, no model is trained
    and every score defaults to 0.5.
    """
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    tables = build_features(
        warehouse.index_notes(), warehouse.historical_notes(), rule_book
    )
    feature_names, inputs = _build_risk_inputs(
        tables, warehouse.table("encounters"), rule_book.label_names
    )
    cases = checkpoint(training.with_outcomes(inputs, warehouse, cutoff))

    cases = cases.withColumn("features", array_to_vector(F.col("inputs")))
    examples = training.training_cases(cases)
    score = F.lit(training.DEFAULT_SCORE)
    output_path = resolve_output_dir(spark, out_dir, "outcome-model")
    if training.has_two_classes(examples, "needed_care"):
        estimator = LogisticRegression(labelCol="needed_care", regParam=0.05, tol=1e-4)
        estimator.fit(examples).save(files.join(output_path, "model"))
        cases = LogisticRegressionModel.load(
            files.join(output_path, "model")
        ).transform(cases)
        score = training.class_probability(1)

    scored = cases.select(ENCOUNTER_COL, "fold", "needed_care", score.alias("score"))
    report = {"features": feature_names, "test_auc": training.held_out_auc(scored)}
    files.write_text_atomically(spark, output_path, "report.json", json.dumps(report))
    return scored


def _build_risk_inputs(
    tables: FeatureTables, encounters: DataFrame, labels: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return the feature names and a DataFrame with an ``inputs`` array of feature values per cohort encounter."""
    facts = (
        tables.stacked()
        .drop("text_string")
        .distinct()
        .join(encounters.select(ENCOUNTER_COL, "enc_date"), ENCOUNTER_COL)
    )
    is_history = F.col("table_name") == "nlp_model"
    is_index = F.col("table_name") == "nlp_index"
    is_recent = is_history & F.datediff("enc_date", "note_date").between(
        1, _RECENT_DAYS
    )
    feature_exprs = {
        "positive_dates": F.log1p(F.coalesce(F.max("note_count"), F.lit(0))),
        "recent_mentions": F.log1p(F.count_if(is_recent)),
    }
    for name in labels:
        feature_exprs[f"history:{name}"] = F.log1p(
            F.count_if(is_history & (F.col(LABEL_COL) == name))
        )
        feature_exprs[f"index:{name}"] = F.signum(
            F.count_if(is_index & (F.col(LABEL_COL) == name))
        )
    return list(feature_exprs), facts.groupBy(ENCOUNTER_COL).agg(
        F.array(*feature_exprs.values()).alias("inputs")
    )
