"""Link patient ids that share encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.operators.components import connected_components
from chartsift.operators.joins import lookup_join
from chartsift.schema import ENCOUNTER_COL, PATIENT_COL
from chartsift.storage.scratch import checkpoint


def patient_groups(notes: DataFrame) -> DataFrame:
    """Return each ``studyid`` with the smallest id (``group_id``) and ``group_size`` of its connected component.

    Two ids are linked if they share an encounter, either directly or transitively.
    """
    pairs = checkpoint(
        notes.select(PATIENT_COL, ENCOUNTER_COL)
        .filter(F.col(PATIENT_COL).isNotNull())
        .distinct()
    )
    # Linking each id to the encounter's smallest patient id gives the same components as linking all pairs.
    id_ranges = (
        pairs.dropna()
        .groupBy(ENCOUNTER_COL)
        .agg(F.min(PATIENT_COL).alias("a"), F.max(PATIENT_COL).alias("last"))
    )
    shared_encounters = checkpoint(id_ranges.filter(F.col("a") != F.col("last")))
    edges = lookup_join(
        pairs.dropna(),
        shared_encounters,
        shared_encounters.count(),
        ENCOUNTER_COL,
        [PATIENT_COL],
    )
    components = connected_components(edges.select("a", F.col(PATIENT_COL).alias("b")))

    groups = checkpoint(
        components.groupBy("component").agg(
            F.min("node").alias("first"), F.count("*").alias("size")
        )
    )
    linked = lookup_join(
        components, groups, groups.count(), "component", ["node"]
    ).withColumnRenamed("node", PATIENT_COL)
    all_patients = (
        pairs.select(PATIENT_COL).distinct().join(linked, PATIENT_COL, "left")
    )
    return all_patients.select(
        PATIENT_COL,
        F.coalesce("first", PATIENT_COL).alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
