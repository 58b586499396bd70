"""A synthetic dataset small enough to verify by hand."""

from datetime import date

from chartsift import Rule, RuleBook

RULE_BOOK = RuleBook(
    [
        Rule(1, "MOOD", "depressed", "depress(?:ed|ion)"),
        Rule(2, "BEHAV_SYMPT", "anger at school", "angry at school"),
        Rule(3, "ENV_STRESS", "divorce", "divorce"),
        Rule(4, "SLEEP", "insomnia", "insomnia"),
        Rule(5, "SUBSTANCE", "drug addiction", "addict(?:ed|ion)"),
        Rule(6, "MOOD", "Anxiety", "anxious"),
    ]
)

VISIT_DATE = date(2022, 6, 1)
_WINDOW = {"start_date": date(2021, 6, 1), "end_date": date(2022, 5, 31)}


def make_index_note(patient, encounter, text):
    return {
        "studyid": patient,
        "pat_enc_csn_id": encounter,
        "note_date": VISIT_DATE,
        "note_text": text,
        **_WINDOW,
    }


def make_historical_note(patient, index_encounter, encounter, note_date, text):
    return {
        **make_index_note(patient, encounter, text),
        "note_date": note_date,
        "index_pat_enc_csn_id": index_encounter,
    }


INDEX_NOTES = [
    make_index_note(1, 100, "Depressed.\nStill depressed"),
    make_index_note(1, 100, "angry at school"),
    make_index_note(2, 200, "parents divorce"),
    make_index_note(3, 300, "insomnia, anxious"),
    make_index_note(4, 400, "addiction"),
    make_index_note(5, 500, None),
]
HISTORICAL_NOTES = [
    make_historical_note(1, 100, 90, date(2022, 1, 10), "divorce, divorce"),
    make_historical_note(1, 100, 90, date(2022, 1, 10), "addicted"),
    make_historical_note(1, 100, 91, date(2022, 2, 1), "insomnia"),
    make_historical_note(1, 100, 100, date(2022, 5, 31), "depression"),
    make_historical_note(1, 100, 80, date(2020, 1, 1), "depressed"),
    make_historical_note(2, 200, 190, date(2022, 3, 1), "angry\nat school"),
    make_historical_note(3, 300, 290, date(2022, 3, 1), "depression"),
]

EXPECTED_POSITIVE = [(100, 4), (200, 0)]
EXPECTED_MODEL = [
    (100, date(2020, 1, 1), "depression"),
    (100, date(2022, 1, 10), "ENV_STRESS"),
    (100, date(2022, 1, 10), "drug"),
]
EXPECTED_INDEX = [
    (100, VISIT_DATE, "anger", "angry at school"),
    (100, VISIT_DATE, "depression", "Depressed"),
    (100, VISIT_DATE, "depression", "depressed"),
    (200, VISIT_DATE, "ENV_STRESS", "divorce"),
    (400, VISIT_DATE, "drug", "addiction"),
]
