"""Test data and helpers for the corpus operators. All texts are synthetic, and many cover edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    *"row position lot arc slice rank fingerprint component_id identity label found spans score votes".split(),
    *"quality kept n_words segment number term ids start value weight digest payload date size".split(),
    "with.dot",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\x0b\x0c\r"),
    (9004, "123 456 !!!"),
    (9005, "x"),
    (9006, "very long text, " * 30_000 + "and its end"),
    (9007, "y" * 200_000),
    (9008, "🙂 ÜNÏ\x00code É \x1c\x85 İ"),
    (9009, "a repeated row"),
    (9009, "a repeated row"),
    (9009, "another text under a repeated id"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the smallest id"),
]

_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
}


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as three Parquet files with ``CLASHING_COLUMNS`` added. Short rows are padded with nulls."""
    for name, rows in tables.items():
        schema = pa.schema(
            dict.fromkeys(CLASHING_COLUMNS, pa.string()) | _SCHEMAS[name]
        )
        extra_columns = {
            column: "extra"
            for column in CLASHING_COLUMNS
            if column not in _SCHEMAS[name]
        }
        records = [extra_columns | dict(zip(_SCHEMAS[name], row)) for row in rows]
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(records[part::3], schema),
                folder / f"{name}.parquet/{part}.parquet",
            )
    return str(folder)


def documents(spark: SparkSession, folder: Path, rows: Iterable[tuple]) -> DataFrame:
    return spark.read.parquet(
        f"{write_corpus(folder, documents=rows)}/documents.parquet"
    )


def read_input_rows(
    data_root: Path, table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(data_root / scale / f"{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def generate_random_text(
    rng: random.Random, num_words: int, syllables: str = "ta ne ri so lu ka mi do ve pa"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.choice([1, 1, 2, 3, 4, 4])))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_column_shuffles(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges that include ``column``, even nested in a struct. AQE must be disabled."""

    def count_exchanges(node: JavaObject) -> int:
        shuffles_column = (
            node.nodeName() == "Exchange"
            and f'"name":"{column}"' in node.schema().json()
        )
        return shuffles_column + sum(
            count_exchanges(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan())
