"""Suggest new rule terms by mining context patterns from notes.

Hits tend to occur in recurring contexts, or *frames*, such as "struggling with ... since". Unmatched phrases
that occur in several of these frames are candidate terms. A spelling variant of an existing capture inherits
that capture's label. Any other candidate gets the label most overrepresented among its patients.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.expressions import let
from chartsift.functions.matching import rules_in
from chartsift.operators.cleaning import clean
from chartsift.operators.frames import top_n_per_group, with_pushdown_barrier
from chartsift.operators.hits import annotate
from chartsift.operators.joins import bloom_filter_by_keys
from chartsift.operators.partitioning import broadcast_if_small, repartition_if_small
from chartsift.rules import RuleBook
from chartsift.schema import LABEL_COL, PATIENT_COL, TEXT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint, checkpoint_to_parquet

_CLAUSE_ENDS = ".,;:!?"
_TOKEN = rf"(?U)\w+|[{_CLAUSE_ENDS}]"
# Enough context to cover the two tokens before a hit and the one after it.
_CONTEXT = 40
# Minimum number of distinct captures per frame, and of distinct left contexts per phrase.
_MIN_DISTINCT_CONTEXTS = 3
# Minimum hit rate across the frames in which a phrase occurs.
_MIN_FIT = 0.4
_MIN_MISSPELLED_LENGTH = 5
_FRAME_COLUMNS = ["lead", "follower"]


def suggest_rule_terms(
    spark: SparkSession, data_dir: str, per_label: int = 10
) -> DataFrame:
    """Return the top suggestions per label from the index and historical notes; see ``suggest_terms``."""
    warehouse = Warehouse(spark, data_dir)
    return suggest_terms(warehouse.all_notes(), warehouse.rule_book(), per_label)


def suggest_terms(
    notes: DataFrame, rule_book: RuleBook, per_label: int = 10
) -> DataFrame:
    """Assign unmatched phrases to their most likely label and rank them within each label.

    Frames are learned from all notes, and a phrase may extend to the end of its clause. Notes with a null
    patient ID are excluded only from patient counts.

    Columns:
        kind: ``misspelling`` (of the capture in ``resembles``), ``word`` or ``phrase``.
        patients: number of distinct patients whose notes contain the phrase in a frame.
        frame_fit: hit rate of the phrase's frames, weighted by how often the phrase occurs in each.
        lift: the label's prevalence among the phrase's patients, relative to its base rate.
        pattern: regex to add to the rule file.
    """
    # Deduplicate so that repeated text counts once per patient. Checkpoint so both passes read the same cleaned text.
    cleaned = checkpoint_to_parquet(
        clean(notes.select(PATIENT_COL, TEXT_COL).distinct(), rule_book),
        "cleaned-notes",
    )
    hits = annotate(
        cleaned, replace(rule_book.labelled(), cleaner=_identity), context=_CONTEXT
    ).select(
        PATIENT_COL,
        LABEL_COL,
        F.array_join(_tokenize(F.col("capture")), " ").alias("wording"),
        F.array_join(F.slice(_tokenize(F.col("precontext")), -2, 2), " ").alias("lead"),
        F.get(_tokenize(F.col("postcontext")), 0).alias("follower"),
    )
    hits = checkpoint(hits.distinct())
    frames = hits.groupBy(*_FRAME_COLUMNS).agg(
        F.count("*").alias("hits"), F.count_distinct("wording").alias("wordings")
    )
    frames = checkpoint(
        frames.filter(
            (F.col("wordings") >= _MIN_DISTINCT_CONTEXTS)
            & ~F.col("lead").rlike(r"(^|[.!?])$")
        )
    )

    slot_fillers = checkpoint(_extract_slot_fillers(cleaned, rule_book, frames))
    known_terms = hits.select(F.col("wording").alias("suggestion")).distinct()
    phrases = _drop_fragments(
        checkpoint(
            _hit_like_phrases(slot_fillers, frames).join(
                known_terms, "suggestion", "left_anti"
            )
        )
    )
    associations = _score_label_associations(
        slot_fillers.join(broadcast_if_small(phrases), "suggestion", "left_semi"), hits
    )
    candidate_labels = associations.join(
        _find_spelling_variants(phrases, hits), ["suggestion", LABEL_COL], "full"
    ).fillna(0.0)
    is_misspelling = F.col("resembles").isNotNull()
    best_labels = top_n_per_group(
        candidate_labels,
        "suggestion",
        [is_misspelling.desc(), F.desc("evidence"), F.col(LABEL_COL)],
        1,
        "choice",
    )

    sort_order = [
        is_misspelling.desc(),
        (F.col("evidence") * F.col("frame_fit")).desc(),
        F.col("suggestion"),
    ]
    kind = (
        F.when(is_misspelling, "misspelling")
        .when(F.col("suggestion").contains(" "), "phrase")
        .otherwise("word")
    )
    pattern = F.concat(
        F.lit(r"\b"), F.replace("suggestion", F.lit(" "), F.lit(r"\W+")), F.lit(r"\b")
    )
    ranked = top_n_per_group(
        best_labels.join(phrases, "suggestion"),
        LABEL_COL,
        sort_order,
        per_label,
        "place",
    )
    return ranked.withColumns({"kind": kind, "pattern": pattern}).select(
        LABEL_COL,
        "place",
        "suggestion",
        "kind",
        "resembles",
        "patients",
        "frame_fit",
        "lift",
        "pattern",
    )


def _identity(text: Column) -> Column:
    return text


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)


def _split_clauses(tokens: Column) -> Column:
    """Return one array per clause: the two preceding tokens (null-padded), its words and its closing punctuation."""

    def is_clause_end(pos: Column) -> Column:
        return F.coalesce(F.lit(_CLAUSE_ENDS).contains(F.get(tokens, pos)), F.lit(True))

    def split_at(end_positions: Column) -> Column:
        def slice_clause(end: Column, clause_index: Column) -> Column:
            start = F.coalesce(F.get(end_positions, clause_index - 1), F.lit(-1)) - 1
            return F.transform(
                F.sequence(start, F.least(end, F.size(tokens) - 1)),
                lambda pos: F.get(tokens, pos),
            )

        return F.transform(end_positions, slice_clause)

    return let(F.filter(F.sequence(F.lit(0), F.size(tokens)), is_clause_end), split_at)


def _extract_slot_fillers(
    cleaned: DataFrame, rule_book: RuleBook, frames: DataFrame
) -> DataFrame:
    """Extract the shortest unmatched span filling each frame, as distinct (patient, ``suggestion``, frame) rows."""
    # Split into clauses first. Carrying the whole note with each exploded token would be quadratic in note length.
    clauses = repartition_if_small(cleaned).select(
        PATIENT_COL,
        F.explode(let(_tokenize(F.col(TEXT_COL)), _split_clauses)).alias("tokens"),
    )
    token_positions = clauses.select("*", F.posexplode("tokens").alias("at", "token"))

    # Apply a Bloom filter before the join to keep only the few tokens that may start a frame.
    left_context = F.concat_ws(" ", F.get("tokens", F.col("at") - 1), "token")
    remaining_tokens = F.slice("tokens", F.col("at") + 2, F.size("tokens")).alias(
        "rest"
    )
    frame_starts = bloom_filter_by_keys(
        token_positions, left_context, frames.select("lead")
    ).select(PATIENT_COL, left_context.alias("lead"), remaining_tokens)
    right_contexts = frames.groupBy("lead").agg(
        F.collect_list("follower").alias("followers")
    )
    frame_starts = frame_starts.join(
        broadcast_if_small(right_contexts, frames.count()), "lead"
    )

    tail_tokens = F.slice("rest", 2, F.size("rest"))
    span_lengths = F.transform(
        F.array_intersect("followers", tail_tokens),
        lambda token: F.array_position(tail_tokens, token),
    )
    slot_fillers = (
        with_pushdown_barrier(
            frame_starts, "length", F.array_min(span_lengths).cast("int")
        )
        .select(
            PATIENT_COL,
            "lead",
            F.get("rest", F.col("length")).alias("follower"),
            F.array_join(F.slice("rest", 1, F.col("length")), " ").alias("suggestion"),
            F.array_join("rest", " ").alias("clause"),
        )
        .filter(F.col("suggestion").rlike(r"\A[\p{L} ]+\z"))
        .distinct()
    )
    # Words that precede a hit in the same clause, as in "nausea on <drug>", do not need their own rule.
    is_matched = F.size(rules_in(F.col("clause"), rule_book)) > 0
    unmatched = with_pushdown_barrier(slot_fillers, "is_matched", is_matched).filter(
        ~F.col("is_matched")
    )
    return unmatched.select(PATIENT_COL, "suggestion", *_FRAME_COLUMNS).distinct()


def _hit_like_phrases(slot_fillers: DataFrame, frames: DataFrame) -> DataFrame:
    phrase_frame_counts = slot_fillers.groupBy("suggestion", *_FRAME_COLUMNS).agg(
        F.count("*").alias("uses")
    )
    unmatched_counts = phrase_frame_counts.groupBy(*_FRAME_COLUMNS).agg(
        F.sum("uses").alias("others")
    )
    hit_rate = F.col("hits") / (F.col("hits") + F.col("others"))
    frame_hit_rates = broadcast_if_small(
        checkpoint(
            frames.join(unmatched_counts, _FRAME_COLUMNS).select(
                *_FRAME_COLUMNS, hit_rate.alias("purity")
            )
        )
    )
    fit_scores = (
        phrase_frame_counts.join(frame_hit_rates, _FRAME_COLUMNS)
        .groupBy("suggestion")
        .agg(
            F.count_distinct("lead").alias("leads"),
            F.round(F.sum(F.col("uses") * F.col("purity")) / F.sum("uses"), 6).alias(
                "frame_fit"
            ),
        )
    )
    patient_counts = slot_fillers.groupBy("suggestion").agg(
        F.count_distinct(PATIENT_COL).alias("patients")
    )
    meets_thresholds = (
        (F.col("leads") >= _MIN_DISTINCT_CONTEXTS)
        & (F.col("frame_fit") >= _MIN_FIT)
        & (F.col("patients") > 1)
    )
    return (
        fit_scores.join(patient_counts, "suggestion")
        .filter(meets_thresholds)
        .drop("leads")
    )


def _drop_fragments(phrases: DataFrame) -> DataFrame:
    """Drop phrases that are a prefix or suffix of a longer phrase with an equal or higher ``frame_fit``."""
    text = F.col("suggestion")
    num_spaces = F.size(F.split(text, " ")) - 1
    subphrases = F.transform(
        F.sequence(-num_spaces, num_spaces),
        lambda n: F.call_function("substring_index", text, F.lit(" "), n),
    )
    fragments = phrases.select(
        F.explode(subphrases).alias("fragment"), F.col("frame_fit").alias("whole_fit")
    )
    is_subsumed = (text == F.col("fragment")) & (
        F.col("frame_fit") <= F.col("whole_fit")
    )
    return checkpoint(phrases.join(fragments, is_subsumed, "left_anti"))


def _score_label_associations(slot_fillers: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute the ``lift`` and z-score (``evidence``) of each phrase-label pair among patients with hits."""
    profiles = checkpoint(
        hits.dropna(subset=PATIENT_COL)
        .groupBy(PATIENT_COL)
        .agg(F.collect_set(LABEL_COL).alias("labels"))
    )
    prevalence = F.count("*") / profiles.agg(F.count("*")).scalar()
    base_rates = (
        profiles.select(F.explode("labels").alias(LABEL_COL))
        .groupBy(LABEL_COL)
        .agg(prevalence.alias("share"))
    )

    phrase_patients = (
        slot_fillers.select("suggestion", PATIENT_COL)
        .distinct()
        .join(profiles, PATIENT_COL)
    )
    patient_counts = phrase_patients.groupBy("suggestion").agg(
        F.count("*").alias("users")
    )
    cooccurrences = (
        phrase_patients.select("suggestion", F.explode("labels").alias(LABEL_COL))
        .groupBy("suggestion", LABEL_COL)
        .count()
    )
    expected = F.col("users") * F.col("share")
    z_score = F.try_divide(
        F.col("count") - expected, F.sqrt(expected * (1 - F.col("share")))
    )
    return (
        cooccurrences.join(patient_counts, "suggestion")
        .join(base_rates, LABEL_COL)
        .select(
            "suggestion",
            LABEL_COL,
            (F.col("count") / expected).alias("lift"),
            z_score.alias("evidence"),
        )
    )


def _find_spelling_variants(phrases: DataFrame, hits: DataFrame) -> DataFrame:
    """Fuzzy-match phrases to captures by symmetric delete, removing at most one character from each."""

    def with_deletion_keys(df: DataFrame, text_col: str) -> DataFrame:
        text = F.col(text_col)
        deletion_variants = F.transform(
            F.sequence(F.lit(1), F.length(text) + 1),
            lambda pos: F.overlay(text, F.lit(""), pos, 1),
        )
        eligible = df.filter(F.length(text) >= _MIN_MISSPELLED_LENGTH)
        return eligible.withColumn(
            "key", F.explode(F.array_distinct(deletion_variants))
        )

    max_length = phrases.agg(F.max(F.length("suggestion"))).scalar()
    capture_counts = (
        hits.filter(F.length("wording") <= max_length + 1)
        .groupBy(LABEL_COL, "wording")
        .count()
    )
    fuzzy_matches = with_deletion_keys(phrases, "suggestion").join(
        with_deletion_keys(capture_counts, "wording"), "key"
    )
    return fuzzy_matches.groupBy("suggestion", LABEL_COL).agg(
        F.max_by("wording", F.struct("count", "wording")).alias("resembles")
    )
