import csv
import logging
import re
import uuid
from dataclasses import replace

import pandas as pd
import pytest

from chartsift import cli
from chartsift.storage.outputs import write_csv
from tests.support import example
from tests.support.example import RULE_BOOK
from tests.support.sessions import to_multiset

EXPECTED = [
    to_multiset(example.EXPECTED_POSITIVE),
    to_multiset(example.EXPECTED_MODEL),
    to_multiset(example.EXPECTED_INDEX),
]
TABLE_ATTRIBUTES = {
    "nlp_positive": "positive",
    "nlp_model": "model",
    "nlp_index": "mentions",
}


@pytest.fixture
def sources():
    return pd.DataFrame(example.INDEX_NOTES), pd.DataFrame(example.HISTORICAL_NOTES)


def collect_tables(run):
    return [to_multiset(table) for table in run.tables[:3]]


def read_csv_with_python(directory):
    headers, records = set(), []
    for file in directory.glob("part-*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            header, *rows = csv.reader(lines)
        headers.add(",".join(header))
        records += rows
    return headers, records


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        " outer ",
        '"quoted"',
        '"',
        "a,b",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        "back\\",
        '\\"',
        "#x",
        "🙂",
    ]
    texts += ["NA", "", None]
    df = spark.createDataFrame(
        [(text, i) for i, text in enumerate(texts)], "text string, number int"
    )
    assert to_multiset(write_csv(df, str(tmp_path / "out"))) == to_multiset(df)
    assert to_multiset(read_csv_with_python(tmp_path / "out")[1]) == to_multiset(
        (text or "", str(i)) for i, text in enumerate(texts)
    )


def test_cli_runs_from_argument_file(spark, sources, tmp_path):
    sources[0].rename(columns=str.upper).to_csv(tmp_path / "index.csv")
    (tmp_path / "history").mkdir()
    sources[1][:3].to_csv(tmp_path / "history" / "a.csv", index=False)
    sources[1][2:].iloc[:, ::-1].to_csv(
        tmp_path / "history" / "b.csv", index=False, lineterminator="\r\n"
    )
    (tmp_path / "history" / "readme.txt").write_text("not an extract")
    (tmp_path / "rules.tsv").write_text(
        "".join("\t".join(rule[1:]) + "\n" for rule in RULE_BOOK.rules)
    )
    (tmp_path / "cleaning.tsv").write_text("exclude\taddiction\n")
    (tmp_path / "job.args").write_text(
        f"-i\n{tmp_path}/index.csv\n-s\n{tmp_path}/history\n-r\n{tmp_path}/rules.tsv\n"
    )

    cleaning_args = ["--cleaning-file", f"{tmp_path}/cleaning.tsv", "--write-tallies"]
    cli.main([f"@{tmp_path}/job.args", "--outpath", f"{tmp_path}/out", *cleaning_args])
    (run_dir,) = (tmp_path / "out").iterdir()
    assert read_csv_with_python(run_dir / "index.tsv") == (
        {"pattern\tfrequency"},
        [["addiction\t1"]],
    )
    _, records = read_csv_with_python(run_dir / f"nlp_index_{run_dir.name}")
    assert to_multiset(records) == to_multiset(
        map(str, row) for row in example.EXPECTED_INDEX[:-1]
    )
    checks_df = spark.read.parquet(str(run_dir / "historical_intake" / "file_checks"))
    assert sorted(row.status for row in checks_df.collect()) == [
        "accepted",
        "accepted",
        "unrecognized_type",
    ]


def test_cli_exits_with_message_on_unsupported_format(spark, tmp_path):
    (tmp_path / "rules.tsv").write_text("MOOD\tsad\tsad\n")
    with pytest.raises(SystemExit, match="cannot tell the format of notes.xlsx"):
        cli.main(
            [
                "-i",
                "notes.xlsx",
                "-s",
                "notes.xlsx",
                "-r",
                f"{tmp_path}/rules.tsv",
                "--dont-output-to-csv",
            ]
        )
