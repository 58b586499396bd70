"""Persist hits and reuse them when the labels or rules change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartsift.functions.expressions import nested_literal
from chartsift.operators.features import FeatureTables, features_from_hits
from chartsift.operators.frames import table_digest, union_all
from chartsift.operators.hits import annotate, reassign_hits
from chartsift.rules import CleaningStep, LabelRule, Rule, RuleBook
from chartsift.schema import HISTORICAL, INDEX, LABEL_COL, TEXT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.journal import CommitLog
from chartsift.storage.scratch import resolve_output_dir


class HitStore:
    """Persistent store of unlabelled hits, with a digest of the source notes and the rules and cleaning steps used.

    Each hit includes all columns of its note except the text. ``origin`` records whether the last
    refresh computed the hit (``searched``) or copied it from the previous version (``reused``).
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._journal = CommitLog(spark, folder)

    @property
    def book(self) -> RuleBook:
        """The rules and cleaning steps that produced the stored hits."""
        rules, cleaning = (
            self._journal.state.get(key, ()) for key in ("rules", "cleaning")
        )
        return RuleBook(
            [Rule(*rule) for rule in rules],
            cleaning=[CleaningStep(*step) for step in cleaning],
        )

    def read(self) -> DataFrame:
        state = self._journal.state
        if not state:
            raise FileNotFoundError(f"no hits are stored in {self._journal.path()}")
        schema = StructType.fromJson(state["schema"])
        return self._spark.read.schema(schema).parquet(
            self._journal.path(state["folder"])
        )

    def refresh(
        self, notes: DataFrame, rule_book: RuleBook, *, compare_text: bool = False
    ) -> None:
        """Incrementally update the store to match ``rule_book``, scanning ``notes`` only for new patterns.

        Hits for removed patterns are deleted, and hits for unchanged patterns are remapped to the new rules.
        A change to the cleaning steps or the notes forces a full refresh. Change detection uses all columns
        except the text, which it reads and compares only if ``compare_text`` is set.
        """
        if rule_book.cleaner is not None:
            raise ValueError(
                "a hit store cannot tell when a site cleaner changes; use cleaning steps"
            )
        stored_book = self.book
        digest = table_digest(notes if compare_text else notes.drop(TEXT_COL))
        is_current = (
            stored_book.cleaning == rule_book.cleaning
            and self._journal.state.get("notes") == digest
        )
        reusable_rules = stored_book.rules if is_current else ()
        if is_current and reusable_rules == rule_book.rules:
            return
        cached_patterns = {rule.pattern for rule in reusable_rules}
        uncached_book = rule_book.with_rules(
            rule for rule in rule_book.rules if rule.pattern not in cached_patterns
        )
        hits_by_origin = {
            "searched": annotate(
                notes if uncached_book.rules else notes.limit(0), uncached_book
            )
        }
        if reusable_rules:
            hits_by_origin["reused"] = reassign_hits(
                self.read(), reusable_rules, rule_book
            )
        hits = union_all(
            df.drop(TEXT_COL, LABEL_COL).withColumn("origin", F.lit(origin))
            for origin, df in hits_by_origin.items()
        )

        folder = self._journal.new_folder()
        hits.write.parquet(self._journal.path(folder))
        state = {
            "folder": folder,
            "schema": hits.schema.jsonValue(),
            "rules": rule_book.rules,
            "cleaning": rule_book.cleaning,
        }
        self._journal.commit("refresh", {**state, "notes": digest})

    def labelled_by(self, label_rules: Sequence[LabelRule]) -> DataFrame:
        """Return the stored hits with ``concept_term`` assigned by the given label rules."""
        stored_book = self.book
        return reassign_hits(
            self.read(),
            stored_book.rules,
            replace(stored_book, label_rules=label_rules),
        )


def build_features_from_store(
    store: HitStore, history: DataFrame, label_rules: Sequence[LabelRule]
) -> FeatureTables:
    """Build the feature tables from the stored hits of both extracts, without reading note text."""
    hits = store.labelled_by(label_rules)
    dataset = F.col("dataset")
    return features_from_hits(
        hits.filter(dataset == INDEX), hits.filter(dataset == HISTORICAL), history
    )


def relabel_stored_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label_rules: Sequence[LabelRule] | None = None,
) -> DataFrame:
    """Rebuild the stacked feature tables using ``label_rules``, which defaults to the site's term rules only.

    Notes are scanned only if ``out_dir`` has no reusable hits for notes with exactly the same IDs and dates.
    """
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    store = HitStore(spark, resolve_output_dir(spark, out_dir, "hits"))
    store.refresh(warehouse.all_notes(), rule_book)
    if label_rules is None:
        label_rules = [
            label_rule
            for label_rule in rule_book.label_rules
            if label_rule.field == "term"
        ]
    return build_features_from_store(
        store, warehouse.historical_notes(), label_rules
    ).stacked()


def refresh_hits_for_draft_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored index note hits from the current rules to the draft rules.

    A hit's ``origin`` is ``reused`` if its pattern is in the current rules, and ``searched`` otherwise.
    """
    warehouse = Warehouse(spark, data_dir)
    current_book = warehouse.rule_book(labels=False)
    notes = warehouse.index_notes().select("note_id", TEXT_COL)
    draft_book = current_book.with_rules(warehouse.draft_rules())
    store = HitStore(spark, resolve_output_dir(spark, out_dir, "index-hits"))
    if not store.book.rules:
        store.refresh(notes, current_book, compare_text=True)
    store.refresh(notes, draft_book, compare_text=True)

    current_patterns = {rule.pattern for rule in current_book.rules}
    reused_rule_ids = nested_literal(
        [rule.rule_id for rule in draft_book.rules if rule.pattern in current_patterns],
        "array<bigint>",
    )
    origin = (
        F.when(F.array_contains(reused_rule_ids, F.col("rule_id")), "reused")
        .otherwise("searched")
        .alias("origin")
    )
    line_no = F.col("rule_id").alias("line_no")
    return (
        store.read()
        .select("note_id", line_no, "hit_pos", "capture", "concept", "term", origin)
        .distinct()
    )
