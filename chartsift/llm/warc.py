"""Read and write web pages as WARC archives with deduplicated payloads."""

from __future__ import annotations

import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartsift.llm.bundles import TableStats, explode_bundles
from chartsift.llm.warc_records import (
    Record,
    compress,
    decode_records,
    encode_record,
    encode_message,
    parse_headers,
)
from chartsift.operators.joins import salted_join
from chartsift.operators.partitioning import core_count
from chartsift.storage import files
from chartsift.storage.scratch import resolve_output_dir, checkpoint_to_parquet

_SUFFIX = ".warc.gz"
_DEFAULT_URL = "about:blank"
_DEFAULT_TIMESTAMP = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 1000
_HEADER_BYTES = 512

_CAPTURE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str | None = None,
    *,
    time_column: str | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
) -> str:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory and return its path.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is
    written as a response record and the rest as revisit records that reference it. Page IDs are stored in the
    extension fields ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``. Each file covers roughly ``archive_bytes``
    of input.

    Duplicates are detected from digests alone. Payloads are shuffled once, on a key that is not skewed by
    duplicate payloads or duplicate rows. Files are written through Spark, so the cluster's file systems,
    credentials and commit protocol apply, and a failed task leaves no partial archive.

    Null HTML defaults to an empty payload, a null URL to ``about:blank``, and a missing timestamp to the epoch.
    Null IDs sort last, ties are broken by row hash, and only one of a set of duplicate rows becomes the
    response. Other columns are ignored. Empty input produces a directory with no records.
    """
    spark = pages.sparkSession
    output_dir = resolve_output_dir(spark, output_dir, "archives")
    captures = _build_captures(pages, time_column)
    metadata = checkpoint_to_parquet(
        captures.withColumn("size", F.length("payload").cast("bigint")).drop("payload"),
        "payloads",
    )
    stats = TableStats.take(
        metadata,
        "capture",
        F.col("size") + F.octet_length("url") + _HEADER_BYTES,
        archive_bytes,
    )
    total_bytes = stats.total_bytes
    num_archives = max(
        1,
        min(core_count(spark), total_bytes >> 20),
        math.ceil(total_bytes / archive_bytes),
    )

    # Give each bundle of duplicate rows its own capture key, then number the copies within it from 0.
    capture_key = F.concat_ws("+", "capture", F.nullif("bundle", F.lit(0)))
    captures, metadata = (
        stats.bundled(df).withColumn("capture", capture_key)
        for df in (captures, metadata)
    )
    records = (
        explode_bundles(captures.repartition(num_archives, "capture"))
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("capture").orderBy("capture")) - 1,
        )
        .join(_find_original_captures(metadata, min_revisit_bytes), "capture", "left")
        .mapInArrow(_encode_batches, "value binary")
    )
    records.select(F.col("value").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    for name in files.list_names(spark, output_dir):
        files.rename(spark, output_dir, name, name.removesuffix(".txt") + _SUFFIX)
    return output_dir


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc.gz`` files in a directory, returning one row per response or revisit record.

    ``offset`` and ``length`` locate the record in its ``file``. ``payload_digest`` (prefixed with the algorithm)
    and ``payload_bytes`` describe the full payload even for revisit records, where ``payload`` is null. Each
    compressed file is loaded fully into task memory. A corrupt file or SHA-256 mismatch fails the job with an
    error that names the file.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(str(input_dir))
    )
    return archives.select("path", "content").mapInArrow(
        _decode_batches, from_arrow_schema(_CAPTURE_SCHEMA)
    )


def _build_captures(pages: DataFrame, time_column: str | None) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    epoch_seconds = F.unix_seconds(
        (F.col(time_column) if time_column else F.lit(None)).cast("timestamp")
    )
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.coalesce("url", F.lit(_DEFAULT_URL))).alias("url"),
        F.coalesce(
            F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            F.lit(_DEFAULT_TIMESTAMP),
        ).alias("date"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    return captures.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "date", "digest")))
    )


def _find_original_captures(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``capture`` with a duplicated payload to the ``original`` capture that stores the payload."""
    eligible = metadata.where(F.col("size") >= min_bytes)
    original = F.min(
        F.struct(
            F.col("page_id").isNull().alias("no_id"),
            "page_id",
            "capture",
            "url",
            "date",
        )
    )
    duplicate_digests = (
        eligible.groupBy("digest")
        .agg(original.alias("original"), F.sum("copies").alias("rows"))
        .where("rows > 1")
    )
    duplicate_captures = salted_join(
        eligible.select("capture", "digest"), duplicate_digests, "digest", ["capture"]
    )
    return duplicate_captures.select("capture", "original").distinct()


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode records without the trailing NUL byte, which Spark's text writer adds back as the line separator.

    A gzip member ends with the high byte of its uncompressed size, which is 0 below 16 MB. Larger members get
    an empty member appended so that the output still ends in NUL.
    """
    for batch in batches:
        members = map(_encode_capture, batch.to_pylist())
        lines = [
            (member + compress(b"") if member[-1] else member)[:-1]
            for member in members
        ]
        yield pa.record_batch({"value": pa.array(lines, pa.binary())})


def _encode_capture(row: dict) -> bytes:
    original = row["original"]
    is_revisit = original is not None and (row["capture"], row["copy"]) != (
        original["capture"],
        0,
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(row["capture"], row["copy"]),
        "WARC-Date": row["date"],
        "WARC-Target-URI": _escape_url(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["capture"], 0),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(row["payload"]),
    }
    return encode_record(
        headers,
        encode_message(
            "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else row["payload"]
        ),
    )


def _record_id(capture_key: str, copy_index: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture_key}/{copy_index}')}>"


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records = decode_records(memoryview(content.as_buffer()))
            file_name = path.rpartition("/")[2]
            rows = (
                _capture_row(file_name, record)
                for record in records
                if _is_http_capture(record)
            )
            try:
                while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, _CAPTURE_SCHEMA)
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _is_http_capture(record: Record) -> bool:
    record_type = record.headers.get("warc-type")
    return record_type == "revisit" or (
        record_type == "response" and record.block.startswith(b"HTTP/")
    )


def _capture_row(file_name: str, record: Record) -> dict:
    def parse_optional_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    headers = record.headers
    http_headers, body_start = parse_headers(record.block) if record.block else ({}, 0)
    payload = record.block[body_start:] if headers["warc-type"] == "response" else None
    digest = headers.get("warc-payload-digest")
    if payload is not None:
        declared_digest = digest
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        if (
            declared_digest
            and len(declared_digest) == len(digest)
            and declared_digest.lower() != digest
        ):
            raise ValueError(
                f"the payload at offset {record.offset} does not match its digest"
            )
    return {
        "file": file_name,
        "offset": record.offset,
        "length": record.length,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": parse_optional_int(headers.get("warc-page-id")),
        "refers_to": parse_optional_int(headers.get("warc-refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": (
            parse_optional_int(http_headers.get("content-length"))
            if payload is None
            else len(payload)
        ),
        "payload": payload,
    }
