"""Test the report and variant jobs on small synthetic datasets against manually calculated expected rows."""

import hashlib
import math
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from chartsift import CleaningStep, LabelRule, Rule
from chartsift.sources.warehouse import SCHEMAS
from tests.support.jobs import discover_jobs, running_ahead
from tests.support.sessions import to_multiset
from tests.support.sites import Site

JOBS = discover_jobs()
VISIT_DATE = date(2024, 3, 1)
RULE_TABLES = {
    "regex_rules": [
        Rule(1, "MOOD", "anxiety", "anxious")._asdict(),
        Rule(2, "MOOD", "anxiety attack", r"panic\w*")._asdict(),
        Rule(3, "MOOD", "depressed", "sad")._asdict(),
        Rule(4, "SLEEP", "insomnia", "insomnia")._asdict(),
        Rule(5, "MOOD", "depressed", "sad")._asdict(),
    ],
    "label_rules": [
        LabelRule(1, "term", "anx", "anxiety")._asdict(),
        LabelRule(2, "term", "depres", "depression")._asdict(),
    ],
    "cleaning_rules": [
        CleaningStep(1, "exclude", "void")._asdict(),
        CleaningStep(2, "strip", "sad scale")._asdict(),
    ],
}
CASES = {}
_note_ids = count(1000)


def before(days):
    return None if days is None else VISIT_DATE - timedelta(days)


def visit(encounter, text, patient=1, days=0, **overrides):
    """Build an index note row."""
    row = {
        "studyid": patient,
        "pat_enc_csn_id": encounter,
        "note_date": before(days),
        "note_text": text,
    }
    return (
        {"note_id": next(_note_ids), "start_date": before(365), "end_date": before(1)}
        | row
        | overrides
    )


def make_historical_note(index_encounter, days, text, encounter=9, **overrides):
    """Build a historical note row linked to an index encounter."""
    return visit(
        encounter, text, days=days, index_pat_enc_csn_id=index_encounter, **overrides
    )


def encounter(encounter_id, days=0, **overrides):
    return {
        "pat_enc_csn_id": encounter_id,
        "studyid": 1,
        "enc_date": before(days),
        "is_index": True,
    } | overrides


def make_outcomes(*needed_care):
    return [
        {"pat_enc_csn_id": encounter_id, "needed_care": outcome}
        for encounter_id, outcome in enumerate(needed_care, 1)
    ]


def make_feed_message(note_id, revision, days, text, filed_at, **overrides):
    row = {
        "studyid": 1,
        "note_date": before(days),
        "note_text": text,
        "filed_at": filed_at,
    }
    return (
        {"note_id": note_id, "revision": revision, "is_deleted": False}
        | row
        | overrides
    )


def register_case(job_name, expected, **tables):
    CASES[job_name] = tables, expected


def risk(log_odds):
    return 1 / (1 + math.exp(-log_odds))


MIDNIGHT = datetime(2024, 3, 1)
JUST_BEFORE_MIDNIGHT = MIDNIGHT - timedelta(microseconds=1)
register_case(
    "model_features_as_filed",
    encounters=[encounter(1)],
    note_feed=[
        make_feed_message(1, 1, 10, "sad", JUST_BEFORE_MIDNIGHT),
        make_feed_message(1, 2, 10, None, MIDNIGHT, is_deleted=True),
        make_feed_message(2, 1, 11, "sad", MIDNIGHT),
        make_feed_message(3, 2, 365, "anxious", datetime(2024, 1, 1)),
        make_feed_message(3, 1, 12, "sad", JUST_BEFORE_MIDNIGHT),
        make_feed_message(4, 1, 366, "sad", JUST_BEFORE_MIDNIGHT),
        make_feed_message(5, 1, 13, "sad", JUST_BEFORE_MIDNIGHT, pat_enc_csn_id=1),
        make_feed_message(6, 1, 14, "sad", datetime(2024, 1, 1)),
        make_feed_message(6, 2, 14, "sad", JUST_BEFORE_MIDNIGHT, studyid=2),
    ],
    expected=[(1, before(10), "depression"), (1, before(365), "anxiety")],
)
register_case(
    "label_recency_features",
    encounters=[encounter(1), encounter(2, None)],
    index_notes=[visit(1, "sad"), visit(2, "sad")],
    historical_notes=[
        *(
            make_historical_note(1, days, "panic")
            for days in (0, 1, 30, 30, 31, 180, 365, 366, None)
        ),
        make_historical_note(2, 5, "sad"),
    ],
    expected=[(1, "anxiety", 1, 365, 2, 3, 4, 5)],
)
register_case(
    "label_onset_at_index",
    index_notes=[visit(1, "sad"), visit(2, "sad"), visit(3, "sad"), visit(None, "sad")],
    historical_notes=[
        make_historical_note(1, 500, "panic"),
        make_historical_note(1, 2, "anxious"),
        make_historical_note(1, 3, "sad", encounter=1),
        make_historical_note(2, None, "sad"),
        make_historical_note(None, 1, "sad"),
    ],
    expected=[
        (1, "depression", "new", 0, None),
        (1, "anxiety", "history_only", 2, before(500)),
        (2, "depression", "continuing", 0, None),
        (3, "depression", "new", 0, None),
    ],
)
register_case(
    "feature_evidence",
    index_notes=[visit(None, "sad")],
    historical_notes=[
        make_historical_note(None, 1, "anxious", note_id=8),
        *[make_historical_note(None, 1, "panic" + "." * 45 + "anxious", note_id=7)] * 2,
        make_historical_note(5, 1, "panic"),
    ],
    expected=[(None, before(1), "anxiety", 2, 2, 7, 2, "panic" + "." * 40)],
)
register_case(
    "nlp_positive_primary_care",
    encounters=[
        encounter(1, department="primary_care"),
        encounter(9, department=" Primary_Care "),
        encounter(8, department="emergency"),
    ],
    index_notes=[
        visit(1, "sad"),
        visit(2, "sad"),
        visit(None, "sad"),
        visit(3, "insomnia"),
    ],
    historical_notes=[
        make_historical_note(1, 1, "insomnia", patient=None),
        make_historical_note(1, 1, "sad"),
        make_historical_note(1, 365, "sad"),
        make_historical_note(1, 366, "sad"),
        *(
            make_historical_note(1, 5, "sad", encounter=encounter_id)
            for encounter_id in (1, 7, 8, None)
        ),
        make_historical_note(3, 1, "sad"),
    ],
    expected=[(1, 2), (2, 0)],
)
register_case(
    "run_summary",
    index_notes=[
        *[visit(1, "sad sad Sad")] * 2,
        visit(None, "panic"),
        visit(2, "insomnia"),
    ],
    historical_notes=[
        make_historical_note(1, 1, "sad, insomnia"),
        make_historical_note(1, 2, "sad", encounter=1),
        make_historical_note(None, 1, "fine"),
        make_historical_note(2, 1, "sad"),
    ],
    expected=[
        ("index_notes", 4, None, None),
        ("historical_notes", 4, None, None),
        ("nlp_positive", 2, 1, 2),
        ("nlp_model", 1, 1, None),
        ("nlp_index", 3, 1, None),
        ("nlp_regex", 9, None, None),
    ],
)
register_case(
    "check_input_consistency",
    index_notes=[
        *[visit(1, "")] * 3,
        visit(1, "a", patient=2),
        visit(2, "a", patient=None, end_date=VISIT_DATE),
    ],
    historical_notes=[
        make_historical_note(1, 0, None, encounter=1),
        make_historical_note(1, 365, "a", patient=3),
        make_historical_note(2, None, "a"),
        make_historical_note(3, 366, "a"),
        make_historical_note(None, 400, "a", start_date=None),
    ],
    expected=[
        ("index", "null_field", 1),
        ("index", "no_text", 3),
        ("index", "bad_window", 1),
        ("index", "repeated_row", 2),
        ("index", "several_patients", 4),
        ("historical", "null_field", 2),
        ("historical", "no_text", 1),
        ("historical", "bad_window", 0),
        ("historical", "repeated_row", 0),
        ("historical", "own_encounter", 1),
        ("historical", "outside_window", 2),
        ("historical", "unknown_index", 1),
        ("historical", "other_patient", 2),
    ],
)
register_case(
    "check_output_constraints",
    index_notes=[
        visit(1, "panic".ljust(250, "k")),
        visit(2, "panic".ljust(251, "k")),
        visit(None, "sad", days=None),
    ],
    historical_notes=[
        make_historical_note(1, 1, "insomnia"),
        make_historical_note(1, None, "sad", patient=2),
    ],
    expected=[
        ("nlp_index", 2, "text_too_long", 1),
        ("nlp_index", 2, "no_parent", 1),
        ("nlp_index", None, "null_id", 1),
        ("nlp_index", None, "null_date", 1),
        ("nlp_model", 1, "null_date", 1),
        ("nlp_positive", 1, "repeated_id", 2),
    ],
)
register_case(
    "cohort_attrition",
    index_notes=[
        *(
            visit(encounter_id, text)
            for encounter_id, text in enumerate(
                ["VOID sad", " ", "insomnia", *["sad"] * 4], 1
            )
        ),
        visit(None, "sad"),
    ],
    historical_notes=[
        make_historical_note(3, 1, "sad"),
        make_historical_note(5, 1, "fine"),
        make_historical_note(6, 1, "sad", encounter=6),
        make_historical_note(7, 1, "sad"),
    ],
    expected=[
        (1, "has_notes", 7, 0),
        (2, "has_text", 6, 1),
        (3, "has_hit", 5, 1),
        (4, "in_cohort", 4, 1),
        (5, "has_history", 3, 1),
        (6, "has_history_hit", 2, 1),
        (7, "has_model_row", 1, 1),
    ],
)
register_case(
    "cohort_rate_by_clinic",
    encounters=[
        encounter(1, clinic="North "),
        encounter(2, 1, clinic="north"),
        encounter(3),
        encounter(4),
        encounter(5, is_index=False),
        encounter(6, None),
    ],
    index_notes=[
        visit(1, "sad"),
        visit(1, "panic"),
        visit(3, "insomnia"),
        visit(5, "sad"),
    ],
    expected=[
        ("clinic_month", "north", VISIT_DATE, 1, 1, 1.0),
        ("clinic_month", "north", date(2024, 2, 1), 1, 0, 0.0),
        ("clinic_month", None, VISIT_DATE, 2, 0, 0.0),
        ("clinic", "north", None, 2, 1, 0.5),
        ("clinic", None, None, 2, 0, 0.0),
        ("total", None, None, 4, 1, 0.25),
    ],
)
register_case(
    "rule_ablation",
    index_notes=[visit(None, "sad"), visit(1, "sad, panic")],
    historical_notes=[
        make_historical_note(None, 1, "sad, anxious"),
        make_historical_note(1, 1, "anxious, panic"),
        make_historical_note(1, 2, "panic, insomnia"),
    ],
    expected=[(1, 0, 0, 1), (2, 0, 1, 1), (3, 1, 2, 2), (4, 0, 0, 0)],
)
register_case(
    "rule_coverage",
    index_notes=[visit(1, "sad, sad", note_id=1)] * 2,
    historical_notes=[
        make_historical_note(2, 1, "sad", note_id=1),
        make_historical_note(2, 1, "sad, insomnia", patient=None),
    ],
    expected=[
        (1, "MOOD", "anxiety", "anxiety", 0, 0, 0, 0),
        (2, "MOOD", "anxiety attack", "anxiety", 0, 0, 0, 0),
        (3, "MOOD", "depressed", "depression", 4, 2, 2, 1),
        (4, "SLEEP", "insomnia", None, 0, 1, 1, 0),
    ],
)
register_case(
    "rule_precision_from_reviews",
    hit_reviews=[
        {"review_id": review_id, "capture": capture, "verdict": verdict}
        for review_id, (capture, verdict) in enumerate(
            [
                ("SAD", "affirmed"),
                ("sad", "negated"),
                ("sad", "template"),
                ("sad", "illegible"),
                ("sad", None),
                ("sad ", "affirmed"),
                ("panicky", "other_person"),
            ]
        )
    ],
    expected=[
        (1, 0, 0, 0, 0, 0, None),
        (2, 1, 0, 0, 1, 0, 0.0),
        (3, 4, 1, 1, 0, 1, 0.25),
        (4, 0, 0, 0, 0, 0, None),
    ],
)
register_case(
    "cleaning_impact",
    index_notes=[
        visit(1, "void: sad"),
        visit(2, "sad\nscale"),
        visit(3, "sad"),
        visit(None, "sad"),
    ],
    expected=[
        ("index", "flattened", "depression", 4, 3),
        ("index", "excluded", "depression", 3, 2),
        ("index", "cleaned", "depression", 2, 1),
        *(
            (dataset, cleaning_stage, label, 0, 0)
            for dataset, label in [
                ("index", "anxiety"),
                ("historical", "anxiety"),
                ("historical", "depression"),
            ]
            for cleaning_stage in ("flattened", "excluded", "cleaned")
        ),
    ],
)
# With 300 patients, the 1% threshold is three patients.
OTHER_PATIENT_NOTES = [
    make_historical_note(1, 1, None, patient=patient_id) for patient_id in range(300)
]
register_case(
    "boilerplate_candidates",
    index_notes=[
        *(
            visit(1, text, patient_id)
            for patient_id, text in enumerate(["Ever sad?", "EVER SAD?", "ever sad?"])
        ),
        *(visit(1, "Any panic?", patient_id) for patient_id in (1, 1, 2, None)),
    ],
    historical_notes=OTHER_PATIENT_NOTES,
    expected=[("depression", "ever sad?", 3, 3)],
)
NOTE_PREFIX = "Letter to the parents".ljust(40, ".")
register_case(
    "exclusion_candidates",
    index_notes=[
        *(
            visit(1, text, patient_id)
            for patient_id, text in enumerate(
                [NOTE_PREFIX, NOTE_PREFIX.upper(), f"{NOTE_PREFIX}sad"]
            )
        ),
        *(
            visit(1, text, patient_id)
            for text in (NOTE_PREFIX[:39], "void".ljust(40))
            for patient_id in range(3)
        ),
        *(visit(1, "Call".ljust(40), patient_id) for patient_id in (1, 2, None)),
    ],
    historical_notes=OTHER_PATIENT_NOTES,
    expected=[(NOTE_PREFIX.lower(), 3, 3, 1)],
)
register_case(
    "label_cooccurrence",
    index_notes=[visit(encounter_id, "sad") for encounter_id in (1, 2, 3, 4, None)],
    historical_notes=[
        make_historical_note(1, None, "panic, sad"),
        make_historical_note(2, 1, "panic"),
        make_historical_note(2, 1, "sad", encounter=2),
        make_historical_note(3, 1, "sad"),
        make_historical_note(None, 1, "panic, sad"),
        make_historical_note(5, 1, "panic, sad"),
    ],
    expected=[("anxiety", "depression", 2, 2, 1, 0.75)],
)
register_case(
    "label_outcome_association",
    index_notes=[visit(encounter_id, "sad") for encounter_id in (1, 2, 3, 4)],
    historical_notes=[
        make_historical_note(1, 1, "panic"),
        make_historical_note(4, 1, "panic"),
        make_historical_note(5, 1, "panic"),
    ],
    encounter_outcomes=make_outcomes(1, 0, 0, None, 1),
    expected=[
        ("anxiety", 1, 0, 0, 2, 1.5 * 2.5 / 0.25),
        ("depression", 0, 0, 1, 2, 2.5 / 1.5),
    ],
)
register_case(
    "patient_label_episodes",
    index_notes=[visit(1, "sad")],
    historical_notes=[
        *(make_historical_note(2, days, "sad") for days in (30, 30, 61, None)),
        make_historical_note(2, 45, "sad", patient=None),
    ],
    expected=[
        (1, "depression", 1, before(61), before(61), 1),
        (1, "depression", 2, before(30), VISIT_DATE, 2),
    ],
)
register_case(
    "copied_forward_hits",
    index_notes=[visit(1, "a" + "." * 30 + "sad"), visit(1, "Panic")],
    historical_notes=[
        make_historical_note(1, 4, "b" + "." * 30 + "sad"),
        make_historical_note(1, 4, "panic"),
        make_historical_note(2, 4, "panic"),
    ],
    expected=[(1, "depression", "." * 30 + "sad", 2, before(4), VISIT_DATE, 2)],
)
register_case(
    "negated_hit_rates",
    index_notes=[
        *(
            visit(1, text)
            for text in ("DENIES being sad", "Denies pain. Sad", "no  sign of sad")
        ),
        visit(1, "without" + " " * 33 + "sad"),
    ],
    historical_notes=[make_historical_note(1, 1, "without" + " " * 34 + "panic")],
    expected=[("index", "depression", 4, 2, 0.5), ("historical", "anxiety", 1, 0, 0.0)],
)
SAMPLED_NOTE_IDS = sorted(
    range(30), key=lambda note_id: hashlib.md5(f"{note_id}:3:0".encode()).hexdigest()
)[:25]
register_case(
    "review_sample",
    index_notes=[visit(1, "sad", note_id=note_id) for note_id in range(30)],
    historical_notes=[make_historical_note(2, 1, "sad", note_id=0)],
    expected=[
        ("depression", rank, note_id, 3, 0, "sad", 30)
        for rank, note_id in enumerate(SAMPLED_NOTE_IDS, 1)
    ],
)
register_case(
    "top_captures",
    index_notes=[
        *(visit(1, f"panic{letter}") for letter in "abcdefghijz"),
        visit(1, "PANICZ panicz", patient=None),
    ],
    expected=[
        ("anxiety", 1, "panicz", 2, 1),
        *(
            ("anxiety", rank, f"panic{letter}", 1, 1)
            for rank, letter in enumerate("abcdefghi", 2)
        ),
    ],
)
register_case(
    "features_without_negated_hits",
    index_notes=[visit(1, "Denies panic. Sad"), visit(2, "denies panic")],
    historical_notes=[
        make_historical_note(1, 1, "without insomnia"),
        make_historical_note(1, 2, "panic without being sad"),
        make_historical_note(2, 1, "sad"),
    ],
    expected=[
        ("nlp_index", 1, VISIT_DATE, "depression", "Sad", None),
        ("nlp_model", 1, before(2), "anxiety", None, None),
        ("nlp_positive", 1, None, None, None, 1),
    ],
)
register_case(
    "nlp_positive_without_copies",
    index_notes=[visit(1, "sad"), visit(2, "sad")],
    historical_notes=[
        *(make_historical_note(1, days, "still sad") for days in (1, 2, 3)),
        make_historical_note(1, 1, "insomnia"),
        make_historical_note(2, 1, "fine"),
    ],
    expected=[(1, 2), (2, 0)],
)
register_case(
    "nlp_positive_linked_patients",
    index_notes=[visit(1, "sad"), visit(1, "fine", patient=2)],
    historical_notes=[
        make_historical_note(1, 1, "sad", encounter=7),
        *(
            make_historical_note(1, days, "sad", encounter=8, patient=2)
            for days in (1, 2)
        ),
        make_historical_note(1, 3, "sad", patient=3),
    ],
    expected=[(1, 2), (1, 1)],
)

WEIGHTS = {"n_anxiety": 2, "n_other": 9, "intercept": -1, "note_count": -0.5}
SCORED_SITE = {
    "deployed_model": [
        {"feature": feature, "weight": weight} for feature, weight in WEIGHTS.items()
    ],
    "index_notes": [visit(encounter_id, "sad") for encounter_id in range(1, 6)],
    "historical_notes": [
        make_historical_note(1, 1, "panic"),
        make_historical_note(2, 1, "panic"),
        make_historical_note(4, 1, "insomnia"),
        make_historical_note(4, 2, "insomnia"),
    ],
    "encounters": [
        encounter(1, 1, clinic="A "),
        encounter(2, clinic="a"),
        encounter(3, -30),
        encounter(4, 9),
    ],
    "encounter_outcomes": make_outcomes(1, 0, 0, 1),
}
HIGH, LOW, LOWEST = risk(0.5), risk(-1), risk(-2)
HIGH_ERRORS = (1 - HIGH) ** 2 + HIGH**2
LOW_ERRORS = LOW**2 + (1 - LOWEST) ** 2
register_case(
    "score_with_deployed_model",
    **SCORED_SITE,
    expected=[
        (1, 1, 0.5, HIGH, "n_anxiety"),
        (2, 1, 0.5, HIGH, "n_anxiety"),
        (3, 0, -1.0, LOW, None),
        (4, 2, -2.0, LOWEST, None),
        (5, 0, -1.0, LOW, None),
    ],
)
register_case(
    "validate_deployed_model",
    **SCORED_SITE,
    expected=[
        (
            "total",
            None,
            None,
            4,
            2,
            (2 * HIGH + LOW + LOWEST) / 4,
            (HIGH_ERRORS + LOW_ERRORS) / 4,
            1.5 / 4,
        ),
        ("clinic", "a", None, 2, 1, HIGH, HIGH_ERRORS / 2, 0.5),
        ("clinic", None, None, 2, 1, (LOW + LOWEST) / 2, LOW_ERRORS / 2, 0.0),
        ("band", None, 6, 2, 1, HIGH, HIGH_ERRORS / 2, 0.5),
        ("band", None, 2, 1, 0, LOW, LOW**2, None),
        ("band", None, 1, 1, 1, LOWEST, (1 - LOWEST) ** 2, None),
    ],
)
UNUSED_LABELS = "behav_sympt env_stress mh_referral depression academic adhd anger bully defiant drug meds suicide"
register_case(
    "feature_drift_by_month",
    **SCORED_SITE,
    expected=[
        (VISIT_DATE, "note_count", 2, 2, 0.5, 1.5, 0.5),
        (VISIT_DATE, "n_anxiety", 2, 2, 0.5, 0.5, 0.0),
        *(
            (VISIT_DATE, f"n_{label}", 2, 2, 0.0, 0.0, 0.0)
            for label in UNUSED_LABELS.split()
        ),
    ],
)


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("worked")

    def run_case(job_name):
        site = Site(root_dir / job_name)
        for table, rows in (
            dict.fromkeys(SCHEMAS, ()) | RULE_TABLES | CASES[job_name][0]
        ).items():
            site.add(table, rows)
        return to_multiset(JOBS[job_name](spark, site.dir))

    with running_ahead(request, run_case) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(worked_results, name):
    assert worked_results[name].result() == to_multiset(CASES[name][1])
