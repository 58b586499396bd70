"""Score the cohort with a site's existing risk model."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.models.training import class_probability
from chartsift.operators.features import FeatureTables, build_features, feature_matrix
from chartsift.plans.model_inputs import build_model_feature_matrix
from chartsift.schema import ENCOUNTER_COL, InputError
from chartsift.sources.rule_files import collect_configuration
from chartsift.sources.warehouse import Warehouse
from chartsift.storage import files
from chartsift.storage.outputs import write_parquet
from chartsift.storage.scratch import resolve_output_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression model defined by an intercept and weights for feature matrix columns."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Read JSON such as ``{"intercept": -2.0, "weights": {"note_count": 0.1, "n_suicide": 0.9}}``."""
        return cls(**json.loads(files.read_text(spark, path)))

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> Scorecard:
        """Load ``feature`` and ``weight`` rows, summing duplicates and ignoring features not in ``features``."""
        weights = dict(
            collect_configuration(table.groupBy("feature").agg(F.sum("weight")))
        )
        intercept = weights.pop("intercept", 0.0)
        if unknown := sorted(set(weights) - set(features)):
            log.warning(
                "The model has weights for unknown features, which count as 0: %s",
                ", ".join(unknown),
            )
        return cls(intercept, {name: weights.get(name, 0.0) for name in features})

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def score(self, matrix: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``score`` and ``main_factor`` (the top positively contributing feature, or null)."""
        if missing := sorted(set(self.weights) - set(matrix.columns)):
            raise InputError(
                f"the model needs features that the labels do not give: {', '.join(missing)}"
            )
        terms = {
            name: F.col(f"`{name}`") * float(weight)
            for name, weight in self.weights.items()
        }
        logit = sum(terms.values(), F.lit(float(self.intercept)))
        factors = [
            F.struct(term.alias("term"), F.lit(name).alias("name"))
            for name, term in terms.items()
        ]
        top_factor = F.array_max(F.array(*factors))
        return matrix.withColumn("log_odds", logit).withColumns(
            {
                "score": 1 / (1 + F.exp(-F.col("log_odds"))),
                "main_factor": F.when(top_factor["term"] > 0, top_factor["name"]),
            }
        )


def score_features(
    tables: FeatureTables,
    labels: Sequence[str],
    model_path: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each cohort encounter's ``score`` and whether it meets ``threshold``.

    ``model_path`` points to a scorecard (``.json``) or a saved Spark ML ``PipelineModel``. Both take the feature
    matrix as input, which holds counts derived from ``nlp_positive`` and ``nlp_model``. ``main_factor`` is
    populated only for scorecards.
    """
    matrix = feature_matrix(tables, labels)
    if model_path.endswith(".json"):
        scored = Scorecard.load(matrix.sparkSession, model_path).score(matrix)
    else:
        scored = PipelineModel.load(model_path).transform(matrix)
        scored = scored.withColumns(
            {"score": class_probability(1), "main_factor": F.lit(None).cast("string")}
        )
    at_risk = (F.col("score") >= threshold).alias("at_risk")
    return scored.select(ENCOUNTER_COL, "note_count", "score", at_risk, "main_factor")


def score_cohort(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    out_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Build a site's feature tables, score them with its model and write the results to ``scores``."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    tables = build_features(
        warehouse.index_notes(), warehouse.historical_notes(), rule_book
    )
    scores = score_features(tables, rule_book.label_names, str(model_path), threshold)
    return write_parquet(
        scores, files.join(resolve_output_dir(spark, out_dir, "scores"), "scores")
    )


def score_with_deployed_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each cohort encounter's risk score and main factor, using the site's ``deployed_model`` table."""
    matrix = build_model_feature_matrix(spark, data_dir)
    model = Scorecard.from_table(
        Warehouse(spark, data_dir).table("deployed_model"),
        matrix.drop(ENCOUNTER_COL).columns,
    )
    scores = model.score(matrix).select(
        ENCOUNTER_COL, "note_count", "log_odds", "score", "main_factor"
    )
    return write_parquet(
        scores, files.join(resolve_output_dir(spark, out_dir, "scores"), "scores")
    )
