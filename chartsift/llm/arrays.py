"""NumPy helpers for processing a batch of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
PADDING = 8
BLOCK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that a batch of empty texts is bounded too.
ROW_BYTES = 64

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, ending each batch with the row that reaches ``target_bytes``."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        first = 0
        while first < len(batch):
            start_offset = end_offsets[first - 1] if first else 0
            last = min(
                int(np.searchsorted(end_offsets, start_offset + remaining_bytes)),
                len(batch) - 1,
            )
            buffer.append(batch.slice(first, last + 1 - first))
            first = last + 1
            remaining_bytes = remaining_bytes - (end_offsets[last] - start_offset)
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``raw_bytes``, with ``PADDING`` spaces around each text so reads within that margin never reach another."""
    padding, separator = (pa.scalar(value, texts.type) for value in (" " * PADDING, ""))
    return raw_bytes(pc.binary_join_element_wise(padding, texts, padding, separator))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and index within its group, for contiguous groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


class Words(NamedTuple):
    """The words in a batch: runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased."""

    original: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Text i contains the words in the index range [text_offsets[i], text_offsets[i + 1]).
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        original, offsets = padded_bytes(texts)
        folded = translate_bytes(original, _WORD_BYTES)
        boundaries = np.flatnonzero(np.diff(folded != SPACE)) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(original, folded, starts, ends, np.searchsorted(starts, offsets))

    def as_strings(self) -> pa.Array:
        word_bytes = np.frombuffer(
            self.folded.tobytes().translate(None, b" "), np.uint8
        )
        return binary_array(
            word_bytes, counts_to_offsets(self.ends - self.starts)
        ).view(pa.string())
