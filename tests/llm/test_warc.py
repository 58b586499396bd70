import gzip
import hashlib
import random
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from chartsift.llm.capture_index import index_captures, loser_tree_merge, url_key
from chartsift.llm.queries import archived_captures
from chartsift.llm.warc import read_archives, write_archives
from tests.llm.corpus import read_input_rows, write_corpus
from tests.support.sessions import NO_AQE_SETTINGS, to_multiset, largest_partition_share
from tests.support.sessions import settings as spark_settings

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including WARC header injection attempts.
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "é" * 50)
        for page_id in (5003, 5001, 5002, None)
    ),
    *((page_id, "http://example.org/short", "x" * 99) for page_id in (5004, 5005)),
    (5006, None, None),
    (5007, "", ""),
    (
        5008,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    *[(5009, "http://example.org/twice", "sent twice " * 20)] * 2,
    (5010, "http://example.org/huge", "seventeen bytes. " * 1_000_000),
]


def test_pages_round_trip_as_response_and_revisit_records(spark, data_root, tmp_path):
    pages = [
        *read_input_rows(data_root, "pages", "page_id", "url", "html"),
        *EDGE_CASE_PAGES,
    ]
    expected, first_page_ids = [], {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if len(payload) >= 100 and payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, page_id)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    captures = archived_captures(spark, write_corpus(tmp_path, pages=pages)).collect()
    assert to_multiset(row[:5] for row in captures) == to_multiset(expected)


def test_each_record_is_gzip_member_at_indexed_offset(spark, tmp_path):
    archive_dir = Path(
        write_archives(
            spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA), tmp_path / "out"
        )
    )
    records = read_archives(spark, archive_dir).collect()
    assert len({record.record_id for record in records}) == len(EDGE_CASE_PAGES)
    html_by_page = {
        page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES
    }
    response_id_by_page = {
        record.page_id: record.record_id
        for record in records
        if record.record_type == "response"
    }
    for record in records:
        data = gzip.decompress(
            (archive_dir / record.file).read_bytes()[
                record.offset : record.offset + record.length
            ]
        )
        header, block = data.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        if record.record_type == "response":
            assert (
                record.payload
                == block[:-4].split(b"\r\n\r\n", 1)[1]
                == html_by_page[record.page_id]
            )
        else:
            assert (
                f"WARC-Refers-To: {response_id_by_page[record.refers_to]}".encode()
                in header
            )
    assert all(
        gzip.decompress(file.read_bytes()) is not None
        for file in archive_dir.glob("*.warc.gz")
    )


def test_truncated_archive_error_includes_filename(spark, tmp_path):
    archive_dir = Path(
        write_archives(
            spark.createDataFrame(EDGE_CASE_PAGES[:2], PAGE_SCHEMA), tmp_path / "out"
        )
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        next(archive_dir.glob("*.warc.gz")).read_bytes()[:-5]
    )
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_archives(spark, tmp_path / "cut.warc.gz").collect()


def test_url_key_canonicalizes_variants(spark):
    cases = {
        "https://www.Example.org:443/Path/?b=2&a=1#top": "org,example)/path?a=1&b=2",
        "http://user@example.org/path?a=1&b=2": "org,example)/path?a=1&b=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "Not a URL": "not%20a%20url",
        None: "",
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == cases


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merge_matches_stable_sort(runs):
    keys = [key for run in runs for key in run]
    merged = list(loser_tree_merge(keys, [0, *accumulate(map(len, runs))]))
    assert merged == sorted(range(len(keys)), key=keys.__getitem__)


def test_capture_index_is_globally_sorted_with_skewed_urls(spark):
    rng = random.Random(3)
    sites = [f"site{number}" for number in range(30)] + ["hot"] * 40
    rows = [
        (n, f"http://{rng.choice(sites)}.example/", "page", 3600 * rng.randrange(99))
        for n in range(1500)
    ]
    pages = spark.createDataFrame(rows, f"{PAGE_SCHEMA}, seen bigint").withColumn(
        "seen", F.timestamp_seconds("seen")
    )
    records = read_archives(
        spark, write_archives(pages, time_column="seen", archive_bytes=200_000)
    )
    with spark_settings(spark, NO_AQE_SETTINGS):
        index = index_captures(records, run_bytes=20_000, range_rows=40)
        assert largest_partition_share(index) < 0.35
        captures = sorted(index.collect(), key=lambda capture: capture.position)

    assert [capture.position for capture in captures] == list(range(1500))
    sort_keys = [(capture.url_key, rows[capture.page_id][3]) for capture in captures]
    assert sort_keys == sorted(sort_keys)
    assert min(capture.timestamp for capture in captures) == "19700101000000"
    capture_counts = Counter()
    for capture in captures:
        assert capture.capture_no == capture_counts[capture.url_key]
        capture_counts[capture.url_key] += 1
