"""Reports on cohort attrition and inclusion rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.expressions import let, of_column
from chartsift.functions.matching import rules_in
from chartsift.operators.cleaning import clean
from chartsift.operators.cohort import Cohort, cohort_ids
from chartsift.operators.extracts import flagged_encounters
from chartsift.operators.history import is_own_encounter
from chartsift.operators.hits import with_rules
from chartsift.schema import ENCOUNTER_COL, INDEX_ENCOUNTER_COL, LABEL_COL, TEXT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint

STAGES = (
    "has_notes",
    "has_text",
    "has_hit",
    "in_cohort",
    "has_history",
    "has_history_hit",
    "has_model_row",
)
_STAGE_NO = {name: number for number, name in enumerate(STAGES, start=1)}


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study's attrition funnel, counting the index encounters retained and dropped at each stage."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()

    def get_max_stage(df: DataFrame) -> DataFrame:
        return (
            df.toDF(ENCOUNTER_COL, "reached")
            .groupBy(ENCOUNTER_COL)
            .agg(F.max("reached").alias("reached"))
        )

    index_notes = clean(
        warehouse.index_notes().filter(F.col(ENCOUNTER_COL).isNotNull()), rule_book
    )
    index_stages = checkpoint(
        get_max_stage(
            index_notes.select(
                ENCOUNTER_COL,
                let(of_column(rules_in, TEXT_COL, rule_book), _index_stage),
            )
        )
    )
    cohort = Cohort(index_stages.filter(F.col("reached") == _STAGE_NO["in_cohort"]))
    history = with_rules(cohort.screen(warehouse.historical_notes()), rule_book)
    history_stages = cohort.select(
        get_max_stage(
            history.select(INDEX_ENCOUNTER_COL, _history_stage(F.col("rules")))
        ),
        ENCOUNTER_COL,
    )

    stage_structs = [
        F.struct(
            F.lit(number).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.count_if(F.col("reached") >= number).alias("encounters"),
            F.count_if(F.col("reached") == number - 1).alias("lost"),
        )
        for name, number in _STAGE_NO.items()
    ]
    return (
        get_max_stage(index_stages.union(history_stages))
        .agg(F.array(*stage_structs).alias("stages"))
        .select(F.inline("stages"))
    )


def cohort_rate_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flagged encounters in the cohort at each ``grain``: clinic and month, clinic, and total."""
    warehouse = Warehouse(spark, data_dir)
    members = cohort_ids(warehouse.index_notes(), warehouse.rule_book()).withColumn(
        "is_member", F.lit(True)
    )
    encounters = flagged_encounters(warehouse.table("encounters")).select(
        ENCOUNTER_COL,
        F.lower(F.trim("clinic")).alias("clinic"),
        F.trunc("enc_date", "month").alias("enc_month"),
    )
    grain = F.when(F.grouping("clinic") == 1, "total").when(
        F.grouping("enc_month") == 1, "clinic"
    )
    return (
        encounters.join(members, ENCOUNTER_COL, "left")
        .rollup("clinic", "enc_month")
        .agg(
            grain.otherwise("clinic_month").alias("grain"),
            F.count("*").alias("encounters"),
            F.count("is_member").alias("in_cohort"),
        )
        .select("grain", "clinic", "enc_month", "encounters", "in_cohort")
        .withColumn("cohort_rate", F.col("in_cohort") / F.col("encounters"))
    )


def _index_stage(rules: Column) -> Column:
    return (
        F.when(_has_any_label(rules), _STAGE_NO["in_cohort"])
        .when(F.size(rules) > 0, _STAGE_NO["has_hit"])
        .when(F.col(TEXT_COL) != "", _STAGE_NO["has_text"])
        .otherwise(_STAGE_NO["has_notes"])
    )


def _history_stage(rules: Column) -> Column:
    return (
        F.when(_has_any_label(rules) & ~is_own_encounter(), _STAGE_NO["has_model_row"])
        .when(F.size(rules) > 0, _STAGE_NO["has_history_hit"])
        .otherwise(_STAGE_NO["has_history"])
    )


def _has_any_label(rules: Column) -> Column:
    return F.exists(rules[LABEL_COL], F.isnotnull)
