"""Scan documents for licence statements using prioritised regex signatures."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chartsift.llm.arrays import Words, rebatch_by_bytes
from chartsift.llm.documents import share, select_texts, get_column_type
from chartsift.llm.license_signatures import STANDARD_SIGNATURES, Signature

_DETECTION = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "pinned": pa.bool_(),
    }
)


class Match(NamedTuple):
    # Word offsets into the text; the end is exclusive.
    start: int
    end: int
    signature: Signature


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = STANDARD_SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each row, without a shuffle.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters. A keyword prefilter (one lookup per word)
    selects the signatures to run, and ``resolve_overlaps`` handles overlapping matches. Each detection has ``start``
    and ``end`` word offsets, ``label``, ``confidence`` and ``pinned``. The labels are distinct and sorted, and the
    score is the highest confidence, or 0 if there are no detections.

    Null or empty text has no words and no detections. Rows with null or duplicate ids each produce an output row,
    other columns are ignored, and empty input returns no rows.
    """
    broadcast_scanner = share(docs.sparkSession, LicenseScanner(signatures))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            n_words, detections = broadcast_scanner.value.scan(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "detections": detections,
                }
            )

    detection_type = from_arrow_type(_DETECTION).simpleString()
    schema = f"doc_id {get_column_type(docs, 'doc_id')}, n_words bigint, detections array<{detection_type}>"
    summary_columns = {
        "labels": F.sort_array(F.array_distinct("detections.label")),
        "score": F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
    }
    return select_texts(docs).mapInArrow(scan, schema).withColumns(summary_columns)


class LicenseScanner:
    """Matches texts against compiled signatures, indexed by keyword."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        self._signatures = list(signatures)
        self._patterns = [
            re.compile(f" (?:{signature.pattern})(?= )".encode())
            for signature in signatures
        ]
        keyword_index = defaultdict(list)
        for signature_id, signature in enumerate(signatures):
            for keyword in signature.keywords.split():
                keyword_index[keyword].append(signature_id)
        self._keywords = pa.array(keyword_index, pa.string())
        self._gated = list(keyword_index.values())

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word count and its detections sorted by position."""
        words = Words.of(texts)
        keyword_ids = (
            pc.index_in(words.as_strings(), self._keywords).fill_null(-1).to_numpy()
        )
        detections = [[] for _ in range(len(texts))]
        for i in np.unique(
            np.searchsorted(
                words.text_offsets, np.flatnonzero(keyword_ids >= 0), side="right"
            )
            - 1
        ):
            first, end = words.text_offsets[i : i + 2]
            matched_ids = np.setdiff1d(keyword_ids[first:end], [-1])
            candidates = sorted(
                {
                    signature_id
                    for keyword_id in matched_ids
                    for signature_id in self._gated[keyword_id]
                }
            )
            normalized = b" %b " % b" ".join(
                words.folded[words.starts[first] : words.ends[end - 1]]
                .tobytes()
                .split()
            )
            detections[i] = [
                (start, end, signature.label, signature.confidence, signature.pinned)
                for start, end, signature in resolve_overlaps(
                    self._matches(normalized, candidates)
                )
            ]
        return np.diff(words.text_offsets), pa.array(detections, pa.list_(_DETECTION))

    def _matches(self, text: bytes, candidates: Iterable[int]) -> Iterator[Match]:
        for signature_id in candidates:
            word_offset, byte_offset = 0, 0
            for match in self._patterns[signature_id].finditer(text):
                word_offset = word_offset + text.count(b" ", byte_offset, match.start())
                byte_offset = match.start()
                yield Match(
                    word_offset,
                    word_offset + match[0].count(b" "),
                    self._signatures[signature_id],
                )


def resolve_overlaps(matches: Iterable[Match]) -> list[Match]:
    """Return the labelled matches that remain after overlap suppression, sorted by start offset.

    Matches are processed by descending priority, then descending length, then input order. Unless its signature is
    pinned, a match is suppressed if it is contained in an already accepted match or overlaps one of higher priority.
    """
    by_position: dict[int, list[Match]] = defaultdict(list)
    accepted = []
    for match in sorted(
        matches, key=lambda m: (-m.signature.priority, m.start - m.end)
    ):
        positions = range(match.start, match.end)
        contained = any(m.end >= match.end for m in by_position[match.start])
        outranked = any(
            m.signature.priority > match.signature.priority
            for pos in positions
            for m in by_position[pos]
        )
        if match.signature.pinned or not (contained or outranked):
            accepted.append(match)
            for pos in positions:
                by_position[pos].append(match)
    return sorted(
        (match for match in accepted if match.signature.label),
        key=lambda match: match[:2],
    )
