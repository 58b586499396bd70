import json
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler

from chartsift import InputError, Rule, RuleBook
from chartsift.models.clusters import cluster_encounter_profiles
from chartsift.models.deployed import Scorecard, score_cohort
from chartsift.models.hit_classifier import classify, classify_hits
from chartsift.models.outcome import fit_outcome_weights, predict_encounter_outcome
from chartsift.models.suggestions import suggest_terms
from chartsift.models.text_outcome import predict_outcome_from_text
from chartsift.plans.model_inputs import build_model_feature_matrix
from chartsift.schema import ASSERTION_STATUSES
from chartsift.sources.warehouse import SCHEMAS, Warehouse
from tests.support import brute_force
from tests.support.sessions import deadline
from tests.support.sites import Site


def labels_by_encounter(site, *tables):
    """Map each non-null cohort encounter ID to its labels in the given feature tables."""
    labels = {}
    for table, encounter_id, _, label, _, _ in brute_force.compute_feature_rows(
        *site.extracts(), site.book()
    ):
        if encounter_id is not None:
            labels.setdefault(encounter_id, set()).update(
                [label] if table in tables else []
            )
    return labels


def compute_holdout_auc(scored):
    holdout = scored[(scored.fold == "test") & scored.needed_care.notna()]
    ranks = holdout.score.rank()
    is_positive = holdout.needed_care == 1
    assert min(is_positive.sum(), (~is_positive).sum()) >= 200
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def copy_site_with_table(site, target_dir, table, rows):
    return Site(target_dir).copy(site, *(SCHEMAS.keys() - {table})).add(table, rows)


def test_outcome_weights_match_newtons_method(spark, odd_site, tmp_path):
    label_names = odd_site.book().label_names
    history_labels = labels_by_encounter(odd_site, "nlp_model")
    outcomes = {
        row["pat_enc_csn_id"]: row["needed_care"]
        for row in odd_site.rows("encounter_outcomes")
    }
    samples = [
        (labels, outcomes[enc_id])
        for enc_id, labels in history_labels.items()
        if outcomes.get(enc_id) is not None
    ]
    inputs = np.array(
        [[name in labels for name in label_names] + [True] for labels, _ in samples],
        dtype=float,
    )
    targets = np.array([outcome for _, outcome in samples])
    penalty, weights = np.diag([0.01] * len(label_names) + [0]), np.zeros(
        len(label_names) + 1
    )
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (probs * (1 - probs)) @ inputs / len(samples) + penalty
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - targets) / len(samples) + penalty @ weights
        )

    fitted = {
        row.feature: row[1:]
        for row in fit_outcome_weights(spark, odd_site.dir, tmp_path).collect()
    }
    assert fitted == {
        name: (count, pytest.approx(math.exp(weight), rel=1e-6))
        for name, count, weight in zip(
            [*label_names, "intercept"], inputs.sum(axis=0), weights
        )
    }
    assert LogisticRegressionModel.load(
        str(tmp_path / "model")
    ).intercept == pytest.approx(weights[-1], abs=1e-6)


def test_outcome_weights_are_empty_for_single_class(spark, small_site, tmp_path):
    outcomes = [
        {**row, "needed_care": 1} for row in small_site.rows("encounter_outcomes")
    ]
    assert fit_outcome_weights(
        spark,
        copy_site_with_table(small_site, tmp_path, "encounter_outcomes", outcomes).dir,
    ).isEmpty()


def test_feature_model_meets_holdout_auc_threshold(spark, large_site, tmp_path):
    auc = compute_holdout_auc(
        predict_encounter_outcome(spark, large_site.dir, tmp_path).toPandas()
    )
    assert auc >= 0.7
    assert json.loads((tmp_path / "report.json").read_text())[
        "test_auc"
    ] == pytest.approx(auc, abs=0.002)


def test_text_model_meets_holdout_auc_threshold_and_lists_non_cohort_encounters(
    spark, large_site, tmp_path
):
    scored = predict_outcome_from_text(spark, large_site.dir, tmp_path).toPandas()
    assert compute_holdout_auc(scored) >= 0.75
    review_list = pd.concat(
        map(pd.read_csv, sorted((tmp_path / "review_list").glob("part-*.csv")))
    )
    assert review_list.score.is_monotonic_decreasing
    assert sorted(review_list.pat_enc_csn_id) == sorted(
        scored.pat_enc_csn_id[~scored.in_cohort]
    )
    assert (
        LogisticRegressionModel.load(str(tmp_path / "model")).coefficients.numNonzeros()
        > 0
    )


@pytest.mark.parametrize("job", [predict_encounter_outcome, predict_outcome_from_text])
def test_scores_all_eligible_encounters_without_label_leakage(
    spark, odd_site, tmp_path, job
):
    enc_dates = {
        row["pat_enc_csn_id"]: row["enc_date"]
        for row in odd_site.rows("encounters")
        if row["enc_date"]
    }
    train_ids = {
        enc_id for enc_id, enc_date in enc_dates.items() if enc_date < date(2024, 3, 1)
    }
    outcomes = {
        row["pat_enc_csn_id"]: row["needed_care"]
        for row in odd_site.rows("encounter_outcomes")
    }
    cohort_ids = labels_by_encounter(odd_site).keys()
    ids_with_notes = {row["pat_enc_csn_id"] for row in odd_site.rows("index_notes")}
    eligible_ids = cohort_ids if job is predict_encounter_outcome else ids_with_notes

    scored = sorted(job(spark, odd_site.dir).collect())
    assert [row.pat_enc_csn_id for row in scored] == sorted(
        eligible_ids & enc_dates.keys()
    )
    for row in scored:
        assert row.fold == ("train" if row.pat_enc_csn_id in train_ids else "test")
        assert row.needed_care == outcomes.get(row.pat_enc_csn_id)
        assert row.asDict().get("in_cohort", True) == (row.pat_enc_csn_id in cohort_ids)
        assert 0 < row.score < 1

    altered = [
        {
            "pat_enc_csn_id": enc_id,
            "needed_care": outcomes.get(enc_id) if enc_id in train_ids else 1,
        }
        for enc_id in enc_dates
    ]
    rescored = sorted(
        job(
            spark,
            copy_site_with_table(odd_site, tmp_path, "encounter_outcomes", altered).dir,
        ).collect()
    )
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in scored], abs=1e-9
    )


@pytest.mark.parametrize(
    ("job", "table", "change"),
    [
        (predict_encounter_outcome, "encounter_outcomes", {"needed_care": 1}),
        (predict_outcome_from_text, "encounter_outcomes", {"needed_care": None}),
        (classify_hits, "hit_reviews", {"verdict": "negated"}),
    ],
)
def test_warns_and_skips_training_with_fewer_than_two_classes(
    spark, small_site, tmp_path, caplog, job, table, change
):
    site = copy_site_with_table(
        small_site,
        tmp_path / "site",
        table,
        [row | change for row in small_site.rows(table)],
    )
    assert {row[-1] for row in job(spark, site.dir, tmp_path / "out").collect()} == {
        0.5
    }
    assert "do not have two different classes" in caplog.text
    assert not (tmp_path / "out" / "model").exists()


def test_hit_classifier_meets_holdout_accuracy_threshold(spark, large_site, tmp_path):
    reviews = classify_hits(spark, large_site.dir, tmp_path).toPandas()
    holdout = reviews[
        (reviews.fold == "test") & reviews.verdict.isin(ASSERTION_STATUSES)
    ]
    assert len(holdout) >= 500
    assert (holdout.predicted == holdout.verdict).mean() >= 0.9

    # Synthetic passages.
    passages = [
        ("Negative for ", "anxiety", "."),
        ("Main concern today is ", "anxiety", None),
    ]
    unseen_df = spark.createDataFrame(
        passages, "precontext string, capture string, postcontext string"
    )
    predictions = classify(
        unseen_df, LogisticRegressionModel.load(str(tmp_path / "model"))
    ).collect()
    assert [row.predicted for row in predictions] == ["negated", "affirmed"]


def test_classifies_all_passages_and_hits_without_label_leakage(
    spark, odd_site, tmp_path
):
    reviews = sorted(odd_site.rows("hit_reviews"), key=lambda row: row["review_id"])
    folds = [
        (
            "train"
            if row["reviewed_on"] and row["reviewed_on"] < date(2024, 4, 1)
            else "test"
        )
        for row in reviews
    ]
    scored = sorted(classify_hits(spark, odd_site.dir, tmp_path / "out").collect())
    assert [(row.review_id, row.verdict) for row in scored] == [
        (row["review_id"], row["verdict"]) for row in reviews
    ]
    assert [row.fold for row in scored] == folds
    assert all(
        row.predicted in ASSERTION_STATUSES and 0 <= row.affirmed_score <= 1
        for row in scored
    )
    rule_book = odd_site.book()
    hit_count = sum(
        len(list(brute_force.hits(note["note_text"], rule_book)))
        for note in odd_site.rows("index_notes")
    )
    assert spark.read.parquet(str(tmp_path / "out" / "index_hits")).count() == hit_count

    altered = [
        row if fold == "train" else {**row, "verdict": "template"}
        for row, fold in zip(reviews, folds)
    ]
    rescored = sorted(
        classify_hits(
            spark,
            copy_site_with_table(
                odd_site, tmp_path / "site", "hit_reviews", altered
            ).dir,
        ).collect()
    )
    assert [row.affirmed_score for row in rescored] == pytest.approx(
        [row.affirmed_score for row in scored], abs=1e-9
    )


def test_clusters_explain_profile_variance(spark, medium_site, tmp_path):
    assignments = cluster_encounter_profiles(
        spark, medium_site.dir, tmp_path
    ).toPandas()
    profiles = assignments.labels.str.get_dummies(",")
    centroids = profiles.groupby(assignments.cluster_no).mean()
    assert list(centroids.index) == list(range(6))
    assert assignments.groupby("labels").cluster_no.nunique().max() == 1
    within_cluster_sse = (
        ((profiles - centroids.loc[assignments.cluster_no].to_numpy()) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    for cluster in spark.read.parquet(str(tmp_path / "clusters")).collect():
        assert (
            cluster.encounters == (assignments.cluster_no == cluster.cluster_no).sum()
        )
        assert cluster.mean_profile == pytest.approx(
            centroids.loc[cluster.cluster_no].to_dict()
        )


def test_every_cohort_encounter_is_clustered_by_its_labels(spark, odd_site):
    expected = labels_by_encounter(odd_site, "nlp_index", "nlp_model")
    rows = sorted(
        row[:2] for row in cluster_encounter_profiles(spark, odd_site.dir).collect()
    )
    assert rows == sorted(
        (enc_id, ",".join(sorted(labels))) for enc_id, labels in expected.items()
    )


def test_applies_scorecard_to_feature_matrix(spark, odd_site, tmp_path):
    (tmp_path / "model.json").write_text(
        Scorecard(-1, {"note_count": 0.1, "n_anxiety": 0.75}).to_json()
    )
    scores = {
        row[0]: row
        for row in score_cohort(spark, odd_site.dir, tmp_path / "model.json").collect()
    }
    feature_matrix = build_model_feature_matrix(spark, odd_site.dir).collect()
    assert len(scores) == len(feature_matrix)
    for row in feature_matrix:
        contributions = {
            None: 0,
            "note_count": 0.1 * row.note_count,
            "n_anxiety": 0.75 * row.n_anxiety,
        }
        risk = 1 / (1 + math.exp(1 - sum(contributions.values())))
        assert scores[row[0]][2:] == (
            pytest.approx(risk),
            risk >= 0.5,
            max(contributions, key=contributions.get),
        )


def test_rejects_scorecard_with_unknown_features(spark):
    with pytest.raises(InputError, match="n_sleep"):
        Scorecard(0, {"n_sleep": 1}).score(spark.range(1))


def test_applies_saved_spark_model_to_feature_matrix(spark, small_site, tmp_path):
    train_df = spark.createDataFrame(
        [(0, 0), (1, 0), (4, 1), (9, 1)], "note_count bigint, label int"
    )
    assembler = VectorAssembler(inputCols=["note_count"], outputCol="features")
    model = Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.1, maxIter=5)]
    ).fit(train_df)
    model.save(str(tmp_path / "model"))
    lr_model = model.stages[-1]
    for row in score_cohort(spark, small_site.dir, tmp_path / "model").collect():
        logit = lr_model.intercept + lr_model.coefficients[0] * row.note_count
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_suggests_terms_that_share_contexts_with_hits(spark):
    rule_book = RuleBook(
        [
            Rule(1, "MOOD", "anxiety", "anxiety|panic"),
            Rule(2, "MOOD", "depression", "sadness|low mood"),
        ]
    )
    templates = ["Struggles with {}.", "Main concern is {}.", "Talked about {} today."]
    vocabularies = [
        ["anxiety", "panic", "jitters", "anxeity"],
        ["sadness", "low mood", "loss of interest"],
    ]
    # Synthetic notes: two patient groups, each with its own vocabulary.
    notes = [
        (patient_id, f"Ate lunch at noon. {template.format(term)} Sore knee today.")
        for patient_id in range(12)
        for term in vocabularies[patient_id % 2]
        for template in templates
    ]
    notes += [(None, template.format("nobody")) for template in templates] + [
        (1, None),
        (2, ""),
    ]
    suggestions = suggest_terms(
        spark.createDataFrame(notes, "studyid bigint, note_text string"), rule_book
    ).collect()
    assert sorted(
        (row.concept_term, row.place, row.kind, row.resembles, row.pattern)
        for row in suggestions
    ) == [
        ("anxiety", 1, "misspelling", "anxiety", r"\banxeity\b"),
        ("anxiety", 2, "word", None, r"\bjitters\b"),
        ("depression", 1, "phrase", None, r"\bloss\W+of\W+interest\b"),
    ]


def test_learns_contexts_from_null_patient_notes_and_suggests_long_phrases(spark):
    rule_book = RuleBook([Rule(1, "MOOD", "anxiety", "anxiety|panic|dread")])
    templates = ["Struggles with {}.", "Main concern is {}.", "Talked about {}."]
    phrase = "a knot in the stomach before every single school day"
    # Synthetic notes: only those with a null patient ID have hits in these contexts.
    notes = [
        (None, template.format(word))
        for template in templates
        for word in ("anxiety", "panic", "dread")
    ]
    notes += [
        (patient_id, f"Panic! {template.format(phrase)}")
        for template in templates
        for patient_id in (1, 2)
    ]
    suggestions_df = suggest_terms(
        spark.createDataFrame(notes, "studyid bigint, note_text string"), rule_book
    )
    assert [(row.suggestion, row.patients) for row in suggestions_df.collect()] == [
        (phrase, 2)
    ]


def test_finds_suggestions_at_end_of_long_note_within_timeout(spark):
    rule_book = RuleBook([Rule(1, "MOOD", "anxiety", "anxiety|panic|dread")])
    templates = [
        "Main concern: {}.",
        "Seen. Reports {} today, mild.",
        "Mood?: {}; stable",
    ]
    # Synthetic notes. Each left context crosses a clause boundary, and one note has 400,000 tokens.
    notes = [
        (None, template.format(word))
        for template in templates
        for word in ("anxiety", "panic", "dread")
    ]
    suffix = "Panic! " + " ".join(
        template.format("the jitters") for template in templates
    )
    notes += [(1, suffix), (2, "Ate lunch at noon. " * 80_000 + suffix)]
    with deadline(spark, 60):
        suggestions = suggest_terms(
            spark.createDataFrame(notes, "studyid bigint, note_text string"), rule_book
        ).collect()
    assert [(row.suggestion, row.patients, row.frame_fit) for row in suggestions] == [
        ("the jitters", 2, 0.6)
    ]


def test_suggestions_recover_held_out_rules(spark, large_site):
    rule_book = large_site.book()
    held_out = {
        "depressed mood": "depression",
        "anxious worry": "anxiety",
        "substance use": "drug",
    }
    reduced_rule_book = rule_book.with_rules(
        rule for rule in rule_book.rules if rule.term not in held_out
    )
    recovered = defaultdict(set)
    for row in suggest_terms(
        Warehouse(spark, large_site.dir).all_notes(), reduced_rule_book
    ).collect():
        assert not list(brute_force.hits(row.suggestion, reduced_rule_book))
        for label in brute_force.labels(row.suggestion, rule_book):
            recovered[label].add(row.concept_term)
    assert recovered == {label: {label} for label in held_out.values()}
