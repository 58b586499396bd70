"""Monitor a deployed risk model for predictive performance and feature drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsift.models.deployed import Scorecard
from chartsift.models.training import OUTCOME_CUTOFF
from chartsift.plans.model_inputs import build_model_feature_matrix
from chartsift.schema import ENCOUNTER_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint

RISK_BANDS = 10

_GROUP_COLUMNS = ["grain", "clinic", "risk_band"]
# Cases are ranked within log-odds buckets and then across buckets, so no task has to sort a whole group.
_STEPS_PER_LOG_ODDS = 256


def validate_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the discrimination and calibration of the site's model; see ``validation_report``."""
    warehouse = Warehouse(spark, data_dir)
    matrix = build_model_feature_matrix(spark, data_dir)
    scored = Scorecard.from_table(
        warehouse.table("deployed_model"), matrix.drop(ENCOUNTER_COL).columns
    ).score(matrix)
    clinics = warehouse.table("encounters").select(
        ENCOUNTER_COL, F.lower(F.trim("clinic")).alias("clinic")
    )
    cases = scored.join(
        warehouse.table("encounter_outcomes").dropna(), ENCOUNTER_COL
    ).join(clinics, ENCOUNTER_COL, "left")
    return validation_report(cases)


def validation_report(cases: DataFrame) -> DataFrame:
    """Evaluate ``score`` and ``log_odds`` against ``needed_care`` overall, by ``clinic`` and by 0.1-wide score band.

    ``brier`` is the mean squared error of the score. ``auc`` is the exact fraction of positive-negative pairs in
    which the positive case has the higher log odds, with ties counted as half. It is null if either class is absent.
    """
    risk_band = F.least(
        F.floor(RISK_BANDS * F.col("score")), F.lit(RISK_BANDS - 1)
    ).cast("int")
    outcome_counts = cases.groupBy(
        "clinic", risk_band.alias("risk_band"), "log_odds", "score"
    ).agg(
        F.sum("needed_care").alias("care"),
        F.sum(1 - F.col("needed_care")).alias("no_care"),
    )
    grain = F.col("grain")
    by_grain = outcome_counts.withColumn(
        "grain", F.explode(F.lit(["total", "clinic", "band"]))
    ).withColumns(
        {
            "clinic": F.when(grain == "clinic", F.col("clinic")),
            "risk_band": F.when(grain == "band", F.col("risk_band")),
        }
    )

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    def count_negatives_below(order_col: str, *partition_cols: str) -> Column:
        return F.sum("no_care").over(
            Window.partitionBy(*_GROUP_COLUMNS, *partition_cols).orderBy(order_col)
        ) - F.col("no_care")

    positives = F.col("care")
    negatives = F.col("no_care")
    score = F.col("score")
    sum_exprs = sum_columns("care", "no_care", "scores", "errors", "wins")
    return (
        by_grain.groupBy(*_GROUP_COLUMNS, "log_odds", "score")
        .agg(*sum_columns("care", "no_care"))
        .withColumn("step", F.floor(F.col("log_odds") * _STEPS_PER_LOG_ODDS))
        .withColumn(
            "wins",
            positives * (count_negatives_below("log_odds", "step") + negatives / 2),
        )
        .withColumns(
            {
                "scores": (positives + negatives) * score,
                "errors": positives * (1 - score) ** 2 + negatives * score**2,
            }
        )
        .groupBy(*_GROUP_COLUMNS, "step")
        .agg(*sum_exprs)
        .withColumn(
            "wins",
            F.col("wins") + positives.cast("double") * count_negatives_below("step"),
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(*sum_exprs)
        .select(
            *_GROUP_COLUMNS,
            (positives + negatives).alias("cases"),
            positives.alias("care_cases"),
            (F.col("scores") / (positives + negatives)).alias("mean_score"),
            (F.col("errors") / (positives + negatives)).alias("brier"),
            F.try_divide("wins", positives.cast("double") * negatives).alias("auc"),
        )
    )


def feature_drift_by_month(
    spark: SparkSession, data_dir: str, cutoff: date = OUTCOME_CUTOFF
) -> DataFrame:
    """Measure monthly drift in the model's features against the pre-``cutoff`` baseline; see ``drift_report``."""
    encounter_dates = (
        Warehouse(spark, data_dir)
        .table("encounters")
        .select(ENCOUNTER_COL, "enc_date")
        .dropna()
    )
    return drift_report(
        build_model_feature_matrix(spark, data_dir)
        .join(encounter_dates, ENCOUNTER_COL)
        .drop(ENCOUNTER_COL),
        cutoff,
    )


def drift_report(features: DataFrame, cutoff: date) -> DataFrame:
    """Compare each feature's monthly mean and distribution from ``cutoff`` onward with the earlier baseline.

    Every column other than ``enc_date`` is treated as a count feature. ``distance`` is the Kolmogorov-Smirnov
    statistic, the maximum difference between the two empirical CDFs. Encounters are first aggregated into
    histograms, which stay small because the features count dates and so have bounded cardinality.
    """
    month = F.when(F.col("enc_date") >= cutoff, F.trunc("enc_date", "month")).alias(
        "enc_month"
    )
    unpivoted = features.unpivot("enc_date", None, "feature", "value")
    histogram = checkpoint(unpivoted.groupBy(month, "feature", "value").count())
    months = histogram.agg(F.collect_set("enc_month")).scalar()

    is_baseline = F.col("enc_month").isNull()
    count = F.col("count")
    comparison_counts = histogram.select(
        F.explode(F.when(is_baseline, months).otherwise(F.array("enc_month"))).alias(
            "month"
        ),
        "feature",
        "value",
        F.when(is_baseline, 0).otherwise(count).alias("own"),
        F.when(is_baseline, count).otherwise(0).alias("baseline"),
    )
    window = Window.partitionBy("month", "feature")

    def empirical_cdf(count_col: str) -> Column:
        return F.try_divide(
            F.sum(count_col).over(window.orderBy("value")),
            F.sum(count_col).over(window),
        )

    def weighted_mean(count_col: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(count_col)), F.sum(count_col))

    return (
        comparison_counts.withColumn(
            "gap", F.abs(empirical_cdf("own") - empirical_cdf("baseline"))
        )
        .groupBy(F.col("month").alias("enc_month"), "feature")
        .agg(
            F.sum("own").alias("encounters"),
            F.sum("baseline").alias("baseline_encounters"),
            weighted_mean("own").alias("mean_value"),
            weighted_mean("baseline").alias("baseline_mean"),
            F.max("gap").alias("distance"),
        )
    )
