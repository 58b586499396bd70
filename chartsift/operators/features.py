"""Build feature tables from clinical notes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.functions.expressions import of_column
from chartsift.functions.matching import hits_in, rules_in
from chartsift.operators.cleaning import clean, clean_and_report, with_empty_reports
from chartsift.operators.cohort import Cohort
from chartsift.operators.frames import union_extracts, union_all, with_pushdown_barrier
from chartsift.operators.history import drop_own_encounter, in_window, is_own_encounter
from chartsift.operators.hits import (
    labelled,
    matched_rules,
    explode_labels,
    explode_hits,
)
from chartsift.operators.partitioning import core_count, task_bytes
from chartsift.rules import RuleBook
from chartsift.schema import (
    ENCOUNTER_COL,
    INDEX_ENCOUNTER_COL,
    LABEL_COL,
    PATIENT_COL,
    TEXT_COL,
)
from chartsift.storage.scratch import checkpoint, checkpoint_to_parquet

_STACKED_COLUMNS = (
    "table_name",
    ENCOUNTER_COL,
    "note_date",
    LABEL_COL,
    "text_string",
    "note_count",
)
_REGEX_NOTE_COLUMNS = (
    "note_id",
    PATIENT_COL,
    INDEX_ENCOUNTER_COL,
    ENCOUNTER_COL,
    "note_date",
    "start_date",
    "end_date",
    TEXT_COL,
)
_REGEX_HIT_COLUMNS = (
    "rule_id",
    "hit_pos",
    "concept",
    "term",
    "capture",
    "precontext",
    "postcontext",
    LABEL_COL,
)
# Approximate size of an `nlp_regex` row, excluding the note text and context columns.
_REGEX_FIELD_BYTES = 160
# Each task needs many small chunks for partition sizes to be balanced.
_PIECES_PER_TASK = 32


class FeatureTables(NamedTuple):
    """Output tables of a run. ``nlp_regex`` is set only when context is requested."""

    nlp_positive: DataFrame
    nlp_model: DataFrame
    nlp_index: DataFrame
    nlp_regex: DataFrame | None = None

    def by_name(self) -> dict[str, DataFrame]:
        """Return the available tables, keyed by name."""
        return {
            name: table for name, table in self._asdict().items() if table is not None
        }

    def stacked(self, *leading_cols: str) -> DataFrame:
        """Union the three feature tables, tagged with ``table_name``, using ``pat_enc_csn_id`` as the id column."""
        tables = self._replace(nlp_regex=None).by_name()
        return union_all(
            table.withColumnRenamed(INDEX_ENCOUNTER_COL, ENCOUNTER_COL).withColumn(
                "table_name", F.lit(name)
            )
            for name, table in tables.items()
        ).select(*leading_cols, *_STACKED_COLUMNS)


class SearchResult(NamedTuple):
    """Results of a single pass over both extracts."""

    tables: FeatureTables
    # The `frequency` of each reported cleaning `pattern`, per `dataset`.
    cleaning_tally: DataFrame
    # Aggregated rows whose `count` sums to the row count of `nlp_regex`, if that table was built.
    regex_counts: DataFrame | None = None


def build_features(
    index_notes: DataFrame,
    historical_notes: DataFrame,
    rule_book: RuleBook,
    *,
    context: int = 0,
    label_mode: Literal["last", "all"] = "last",
    enforce_window: bool = False,
) -> FeatureTables:
    """Search both extracts once and build the feature tables from the aggregated, checkpointed findings.

    Args:
        context: if positive, also build ``nlp_regex`` with this many characters around each hit.
        label_mode: whether a hit gets the last label that matches its rule or all matching labels.
        enforce_window: ignore historical notes dated outside their ``start_date`` and ``end_date``.
    """
    options = {
        "context": context,
        "label_mode": label_mode,
        "enforce_window": enforce_window,
    }
    return search_extracts(
        index_notes, historical_notes, rule_book, tally=False, **options
    ).tables


def search_extracts(
    index_notes: DataFrame,
    historical_notes: DataFrame,
    rule_book: RuleBook,
    *,
    tally: bool = True,
    context: int = 0,
    label_mode: Literal["last", "all"] = "last",
    enforce_window: bool = False,
) -> SearchResult:
    """Compute the ``build_features`` tables and the cleaning pattern counts in a single pass over the text.

    Only the cohort's history is searched. The cleaning counts cover all notes, so with ``tally`` the other notes
    are cleaned too. Without it, they are filtered out on read and ``cleaning_tally`` is empty.
    """
    if label_mode not in ("last", "all"):
        raise ValueError(f"label_mode must be 'last' or 'all', not {label_mode!r}")

    has_label = F.col("regex_rows") > 0

    def apply_label_mode(hits: DataFrame) -> DataFrame:
        return explode_labels(hits, rule_book) if label_mode == "all" else hits

    def clean_and_search(notes: DataFrame, hits_expr: Column) -> DataFrame:
        cleaned = (
            clean_and_report(notes, rule_book)
            if tally
            else with_empty_reports(clean(notes, rule_book))
        )
        findings = with_pushdown_barrier(cleaned, "hits", hits_expr)
        if not context:
            return findings
        # Keep hits nested so each note's text is stored once, and use Parquet so the text is read back only once.
        findings = findings.withColumn(
            "regex_rows", F.size(F.array_compact(F.col("hits")[LABEL_COL]))
        )
        findings = findings.withColumn(
            "row_bytes",
            F.octet_length(TEXT_COL).cast("bigint") + 2 * context + _REGEX_FIELD_BYTES,
        )
        return checkpoint_to_parquet(
            findings.withColumn(TEXT_COL, F.when(has_label, F.col(TEXT_COL))),
            "findings",
        )

    index_findings = clean_and_search(
        index_notes, of_column(hits_in, TEXT_COL, rule_book.labelled(), context=context)
    )
    note_cols = [ENCOUNTER_COL, "note_date"]
    index_facts = checkpoint(
        _explode_findings(index_findings, note_cols)
        .groupBy(*note_cols, "rule_id", LABEL_COL, "capture", "pattern")
        .count()
    )
    cohort = Cohort(labelled(index_facts))

    window_filter = in_window() if enforce_window else F.lit(True)
    if tally:
        history = cohort.mark(historical_notes, "wanted").withColumn(
            "wanted", F.col("wanted") & window_filter
        )
    else:
        history = cohort.screen(historical_notes.filter(window_filter)).withColumn(
            "wanted", F.lit(True)
        )
    search_expr = (
        of_column(hits_in, TEXT_COL, rule_book, context=context)
        if context
        else of_column(rules_in, TEXT_COL, rule_book)
    )
    history_findings = clean_and_search(
        history, F.when(F.col("wanted"), search_expr).otherwise(F.array())
    )
    history_facts = _explode_findings(
        history_findings, [PATIENT_COL, ENCOUNTER_COL, "note_date"]
    )
    history_facts = history_facts.withColumn(
        INDEX_ENCOUNTER_COL, F.when(F.col("wanted"), F.col(INDEX_ENCOUNTER_COL))
    )
    history_facts = checkpoint(
        aggregate_mentions(history_facts, "wanted", "rule_id", "pattern")
    )

    mentions = apply_label_mode(history_facts.dropna(subset="rule_id"))
    tables = FeatureTables(
        cohort_positive_table(cohort, mentions, history_facts.filter("wanted")),
        cohort.select(model_table(mentions)),
        index_table(apply_label_mode(index_facts)),
    )
    reports = union_extracts(
        *(
            facts.select("pattern", "count").dropna()
            for facts in (index_facts, history_facts)
        )
    )
    cleaning_counts = reports.groupBy("dataset", "pattern").agg(
        F.sum("count").alias("frequency")
    )
    if not context:
        return SearchResult(tables, cleaning_counts)

    labelled_index = _repartition_by_bytes(
        index_findings.filter(has_label), _estimate_regex_bytes(index_findings)
    )
    labelled_history = _repartition_by_bytes(
        cohort.select_notes(history_findings.filter(has_label)),
        _estimate_regex_bytes(history_findings),
    )
    nlp_regex = regex_table(
        apply_label_mode(explode_hits(labelled_index)),
        apply_label_mode(explode_hits(labelled_history)),
    )
    regex_counts = labelled(
        union_all([apply_label_mode(index_facts), cohort.select(mentions)])
    ).select("count")
    return SearchResult(
        tables._replace(nlp_regex=nlp_regex), cleaning_counts, regex_counts
    )


def features_from_hits(
    index_hits: DataFrame, history_hits: DataFrame, history: DataFrame
) -> FeatureTables:
    """Build the feature tables from precomputed hits. Only index encounter ids are read from ``history``."""
    nlp_index = checkpoint(index_table(index_hits))
    cohort = Cohort(nlp_index)
    mentions = cohort.screen(history_hits)
    nlp_positive = cohort_positive_table(cohort, mentions, history)
    return FeatureTables(nlp_positive, cohort.select(model_table(mentions)), nlp_index)


def aggregate_mentions(history_hits: DataFrame, *extra_cols: str) -> DataFrame:
    """Count hits, grouped by the columns the positive and model tables need plus ``extra_cols``.

    The encounter id is set to null unless it is the index encounter, so a patient's row count scales with
    distinct dates rather than with historical encounters.
    """
    own_encounter = F.when(is_own_encounter(), F.col(ENCOUNTER_COL)).alias(
        ENCOUNTER_COL
    )
    return history_hits.groupBy(
        PATIENT_COL,
        INDEX_ENCOUNTER_COL,
        own_encounter,
        "note_date",
        LABEL_COL,
        *extra_cols,
    ).count()


def index_table(index_hits: DataFrame) -> DataFrame:
    """Return the distinct labels and matched text for each index encounter and note date."""
    return (
        labelled(index_hits)
        .select(
            ENCOUNTER_COL, "note_date", LABEL_COL, F.col("capture").alias("text_string")
        )
        .distinct()
    )


def model_table(history_hits: DataFrame) -> DataFrame:
    """Return the distinct labels and note dates in each index encounter's history, excluding its own notes."""
    return (
        drop_own_encounter(labelled(history_hits))
        .select(INDEX_ENCOUNTER_COL, "note_date", LABEL_COL)
        .distinct()
    )


def cohort_model_table(
    cohort: Cohort, history: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Build just ``nlp_model``, searching only the notes and rules that can contribute to it."""
    return cohort.select(
        model_table(
            matched_rules(
                cohort.screen(drop_own_encounter(history)), rule_book.labelled()
            )
        )
    )


def cohort_positive_table(
    cohort: Cohort, history_hits: DataFrame, history: DataFrame
) -> DataFrame:
    """Count distinct dates with a hit, labelled or not, as ``note_count`` per patient and cohort encounter.

    Hits with a null patient or index encounter id are ignored. A cohort encounter with no counted hits gets one
    row with 0 if it is an index encounter in ``history``. An encounter with hits for two patients gets two rows.
    """
    date_counts = (
        history_hits.dropna(subset=[PATIENT_COL, INDEX_ENCOUNTER_COL])
        .groupBy(PATIENT_COL, INDEX_ENCOUNTER_COL)
        .agg(F.count_distinct("note_date").alias("dates"))
    )
    joined = cohort.select(history.select(INDEX_ENCOUNTER_COL).distinct()).join(
        date_counts, INDEX_ENCOUNTER_COL, "left"
    )
    return joined.select(
        F.col(INDEX_ENCOUNTER_COL).alias(ENCOUNTER_COL),
        F.coalesce("dates", F.lit(0)).alias("note_count"),
    )


def regex_table(index_hits: DataFrame, history_hits: DataFrame) -> DataFrame:
    """Return every labelled hit with its context and cleaned note. ``is_index`` identifies the source extract."""
    tagged = [
        index_hits.withColumn("is_index", F.lit(1)),
        history_hits.withColumn("is_index", F.lit(0)),
    ]
    return labelled(union_all(tagged)).select(
        "is_index", *_REGEX_NOTE_COLUMNS, *_REGEX_HIT_COLUMNS
    )


def feature_matrix(tables: FeatureTables, labels: Sequence[str]) -> DataFrame:
    """Return one row per non-null cohort encounter with ``note_count`` and a distinct date count ``n_<label>`` per label."""
    # Aggregate the unioned tables once instead of joining them.
    unioned = tables.stacked().dropna(subset=ENCOUNTER_COL)
    history_label = F.when(
        F.col("table_name") == "nlp_model", F.lower(LABEL_COL)
    ).alias(LABEL_COL)
    facts = unioned.select(
        ENCOUNTER_COL, "note_count", history_label, "note_date"
    ).distinct()
    has_date = F.col("note_date").isNotNull()
    return facts.groupBy(ENCOUNTER_COL).agg(
        F.coalesce(F.max("note_count"), F.lit(0)).alias("note_count"),
        *(
            F.count_if(has_date & (F.col(LABEL_COL) == name)).alias(f"n_{name}")
            for name in dict.fromkeys(label.lower() for label in labels)
        ),
    )


def _estimate_regex_bytes(findings: DataFrame) -> int:
    """Estimate the bytes the checkpointed findings add to ``nlp_regex``, without reading the note text."""
    return findings.agg(F.sum(F.col("regex_rows") * F.col("row_bytes"))).first()[0] or 0


def _repartition_by_bytes(findings: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition notes based on ``total_bytes``, the estimated size of their ``nlp_regex`` rows.

    Each hit repeats its note's text, so input size is a poor predictor of output size. A long note's hits are
    split into chunks across partitions, and its text is shuffled once per chunk instead of once per hit.
    """
    spark = findings.sparkSession
    bytes_per_task = task_bytes(spark)
    if total_bytes <= bytes_per_task:
        return findings
    chunk_size = F.ceil(bytes_per_task / _PIECES_PER_TASK / F.col("row_bytes")).cast(
        "int"
    )
    chunks = (
        findings.withColumn(
            "hits", F.filter("hits", lambda hit: hit[LABEL_COL].isNotNull())
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.col("regex_rows"), chunk_size))
        )
        .withColumn("hits", F.slice("hits", F.col("first"), chunk_size))
    )
    return chunks.drop("first").repartition(
        max(core_count(spark), math.ceil(total_bytes / bytes_per_task))
    )


def _explode_findings(findings: DataFrame, note_cols: Sequence[str]) -> DataFrame:
    """Explode findings so each hit and each reported ``pattern`` appears once, with at least one row per note.

    ``note_cols`` are needed only on rows with a hit. They are set to null elsewhere so those rows aggregate together.
    """
    exploded = findings.select(
        "*", F.inline_outer(F.arrays_zip("hits", "reported")).alias("hit", "pattern")
    )
    masked_cols = {
        name: F.when(F.col("hit").isNotNull(), F.col(name)) for name in note_cols
    }
    return exploded.withColumns(masked_cols).select("*", "hit.*")
