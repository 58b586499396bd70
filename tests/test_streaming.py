"""Streams give the same result whatever the batch boundaries, and survive stops at the worst moments."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from chartsift.sources.warehouse import SCHEMAS
from chartsift.streaming import features, feed, intake
from tests.support.example import VISIT_DATE, make_historical_note, make_index_note
from tests.support.jobs import stopped_at_commit
from tests.support.odd_files import make_edge_case_deliveries
from tests.support.sessions import to_multiset
from tests.support.sites import RULE_TABLES, Site

# Each job with the tables that it follows, and its last commit in a batch (0 if Spark's file sink commits for it).
STREAMS = [
    (features.stream_nlp_index, ["index_notes"], 0),
    (features.stream_nlp_model, ["index_notes", "historical_notes"], 0),
    (features.stream_nlp_positive, ["historical_notes"], 1),
    (feed.stream_annotate_notes, ["note_feed"], 0),
    (feed.stream_label_trends, ["note_feed"], 1),
    (feed.stream_cleaning_audit, ["note_feed"], 1),
    (feed.stream_late_history_alerts, ["note_feed"], 1),
    (feed.stream_patient_label_state, ["note_feed"], 2),
    (intake.stream_load_exports, ["export_files"], 3),
]


def simulate_crash_before_first_commit(out):
    """Leave things as if the job had died after storing its first batch but before Spark noted that."""
    for name in ("0", ".0.crc"):
        (out / "progress" / "commits" / name).unlink()


@pytest.mark.parametrize(
    ("job", "followed", "last_commit"),
    STREAMS,
    ids=[job.__name__ for job, _, _ in STREAMS],
)
def test_batches_stops_and_replays_do_not_change_the_result(
    spark, odd_site, tmp_path, job, followed, last_commit
):
    site = Site(tmp_path / "site").copy(odd_site, *(SCHEMAS.keys() - followed))
    out = tmp_path / "out"

    def deliver(part):
        for table in followed:
            site.add(table, odd_site.rows(table)[part::2])

    deliver(0)
    job(spark, site.dir, out)
    simulate_crash_before_first_commit(out)
    deliver(1)
    if last_commit:
        with stopped_at_commit(last_commit):
            job(spark, site.dir, out)
    assert to_multiset(job(spark, site.dir, out)) == to_multiset(
        job(spark, odd_site.dir)
    )


def test_history_waits_for_the_index_note_that_admits_it(spark, small_site, tmp_path):
    site = Site(tmp_path / "site").copy(small_site, *RULE_TABLES)
    out = tmp_path / "out"
    site.add(
        "historical_notes", [make_historical_note(1, 100, 9, VISIT_DATE, "bullied")]
    )
    site.add(
        "index_notes",
        [make_index_note(1, 100, "insomnia"), make_index_note(2, None, "anxious")],
    )
    assert features.stream_nlp_model(spark, site.dir, out).isEmpty()
    site.add(
        "historical_notes", [make_historical_note(2, None, None, None, "depressed")]
    )
    site.add("index_notes", [make_index_note(1, 100, "anxious")] * 2)
    expected = [(100, VISIT_DATE, "bully"), (None, None, "depression")]
    assert to_multiset(features.stream_nlp_model(spark, site.dir, out)) == to_multiset(
        expected
    )


def test_a_zero_row_gives_way_and_does_not_come_back(spark, small_site, tmp_path):
    site = Site(tmp_path / "site").copy(small_site, *RULE_TABLES)
    out = tmp_path / "out"
    site.add("index_notes", [make_index_note(1, 100, "anxious")])
    for patient, text, expected in [
        (1, "well", (100, 0)),
        (1, "insomnia", (100, 1)),
        (2, "well", (100, 1)),
    ]:
        site.add(
            "historical_notes",
            [make_historical_note(patient, 100, 9, VISIT_DATE, text)],
        )
        assert to_multiset(
            features.stream_nlp_positive(spark, site.dir, out)
        ) == to_multiset([expected])


def test_with_an_interval_a_job_keeps_running_until_it_is_stopped(
    spark, small_site, tmp_path
):
    site = (
        Site(tmp_path / "site")
        .copy(small_site, *RULE_TABLES)
        .add("index_notes", [make_index_note(1, 1, "anxious")])
    )
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            features.stream_nlp_index, spark, site.dir, tmp_path / "out", "1 second"
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            arrival = Site(tmp_path / "arrival").add(
                "index_notes", [make_index_note(2, 2, "bullied")]
            )
            (site.path("index_notes") / "later.parquet").hardlink_to(
                arrival.path("index_notes") / "part-0.parquet"
            )
            query.processAllAvailable()
            state_metrics = query.recentProgress[0].stateOperators[0].customMetrics
        finally:
            query.stop()
    assert sorted(row.pat_enc_csn_id for row in job.result().collect()) == [1, 2]
    assert any(name.startswith("rocksdb") for name in state_metrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_damaged_file_does_not_stop_the_stream(spark, tmp_path):
    whole = next(
        row
        for row in make_edge_case_deliveries()
        if row["file_name"] == "utf8.sas7bdat"
    )
    cut = whole | {"file_id": -1, "file_bytes": whole["file_bytes"][: -(1 << 16)]}
    ledger = intake.stream_load_exports(
        spark, Site(tmp_path).add("export_files", [whole, cut]).dir
    )
    assert [row[1:4] for row in sorted(ledger.collect())] == [
        ("damaged_file", 0, 1),
        ("accepted", 3, 0),
    ]
