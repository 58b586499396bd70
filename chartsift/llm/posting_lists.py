"""Posting list intersection within a single index segment."""

from __future__ import annotations

import numpy as np

from chartsift.llm.arrays import enumerate_groups

POSITION_TYPE = np.dtype("<i4")

_CANDIDATE_BATCH_SIZE = 1 << 19
_SENTINEL_POSITION = 1 << 62


class PostingLists:
    """Sorted positions per term id. The posting list of term t is ``positions[offsets[t]:offsets[t + 1]]``."""

    def __init__(
        self, positions: np.ndarray, offsets: np.ndarray, document_offsets: np.ndarray
    ) -> None:
        self.counts = np.diff(offsets)
        self._positions = positions
        self._offsets = offsets
        self._document_offsets = document_offsets
        # All lists share one sorted array of (term, position) keys. Keys of different terms are more than 2^32
        # apart, so a lookup past the end of a list is detectable.
        keys = (
            np.repeat(self._base(np.arange(len(self.counts))), self.counts) + positions
        )
        self._keys = np.concatenate([[-_SENTINEL_POSITION], keys, [_SENTINEL_POSITION]])

    def occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the terms' posting lists and return each entry's index into ``terms`` and its position."""
        term_idx, entry_idx = enumerate_groups(self.counts[terms])
        return term_idx, self._positions[
            self._offsets[terms][term_idx] + entry_idx
        ].astype(np.int64)

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or 2^32 if there is none."""
        base = self._base(terms)
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base + positions)] - base, 1 << 32
        )

    def last_until(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position at or before the given one. Such a position must exist."""
        base = self._base(terms)
        return (
            self._keys[np.searchsorted(self._keys, base + positions, side="right") - 1]
            - base
        )

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._document_offsets, positions, side="right") - 1

    @staticmethod
    def _base(terms: np.ndarray) -> np.ndarray:
        return terms.astype(np.int64) << 34


def find_windows(
    postings: PostingLists,
    terms: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    window: int,
    slop: int,
) -> np.ndarray:
    """Match each item's sliding windows and return (item, is exact, start, end) rows, with overlaps merged.

    Item i is ``terms[starts[i]:starts[i] + lengths[i]]``, where -1 is a term without postings.
    """
    matches = [np.empty((0, 4), np.int64)]
    widths = np.minimum(lengths, window)
    for width in np.unique(widths):
        items = np.flatnonzero(widths == width)
        item_idx, window_offsets = enumerate_groups(lengths[items] - width + 1)
        phrases = np.lib.stride_tricks.sliding_window_view(terms, width)[
            starts[items][item_idx] + window_offsets
        ]
        has_postings = (phrases >= 0).all(axis=1)
        distinct = np.unique(
            np.column_stack([items[item_idx][has_postings], phrases[has_postings]]),
            axis=0,
        )
        phrase_items = distinct[:, 0]
        phrases = distinct[:, 1:]

        batch_ids = (
            np.cumsum(postings.counts[phrases].min(axis=1)) // _CANDIDATE_BATCH_SIZE
        )
        for batch in np.split(
            np.arange(len(phrases)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            phrase_idx, start, end = _intersect(postings, phrases[batch], slop)
            matches.append(
                _merge_overlapping_matches(
                    np.column_stack(
                        [
                            phrase_items[batch][phrase_idx],
                            end - start == width,
                            start,
                            end,
                        ]
                    )
                )
            )
    return _merge_overlapping_matches(np.concatenate(matches))


def _intersect(
    postings: PostingLists, phrases: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index, start and end of the minimal spans that contain a phrase's terms in order."""
    width = phrases.shape[1]
    frequency_order = np.argsort(postings.counts[phrases], axis=1, kind="stable")
    rarest = frequency_order[:, 0]

    # Generate candidate start positions from the rarest term. Every other posting list, shifted by its term's
    # offset in the phrase, must have an entry within the slop of the candidate.
    phrase_idx, positions = postings.occurrences(
        phrases[np.arange(len(phrases)), rarest]
    )
    candidates = positions - rarest[phrase_idx]
    for step in range(1, width):
        offset = frequency_order[phrase_idx, step]
        in_range = (
            postings.first_from(phrases[phrase_idx, offset], candidates + offset - slop)
            <= candidates + offset + slop
        )
        phrase_idx = phrase_idx[in_range]
        candidates = candidates[in_range]

    start, last = candidates, candidates + width - 1
    if slop:
        phrase_idx, start, last = _find_minimal_spans(
            postings, phrases, phrase_idx, candidates, slop
        )
    valid = (last - start < width + slop) & (
        postings.document_of(start) == postings.document_of(last)
    )
    return phrase_idx[valid], start[valid], last[valid] + 1


def _find_minimal_spans(
    postings: PostingLists,
    phrases: np.ndarray,
    phrase_idx: np.ndarray,
    candidates: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan forward from each start within the slop to find a span's end, then backward to tighten its start."""
    last = (candidates[:, None] - np.arange(slop + 1)).ravel() - 1
    phrase_idx = np.repeat(phrase_idx, slop + 1)
    for terms in phrases.T:
        last = postings.first_from(terms[phrase_idx], last + 1)
    complete = last < 1 << 32
    phrase_idx = phrase_idx[complete]
    last = last[complete]
    start = last + 1
    for terms in phrases.T[::-1]:
        start = postings.last_until(terms[phrase_idx], start - 1)
    return phrase_idx, start, last


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    if not len(matches):
        return matches
    base = (2 * matches[:, 0] + matches[:, 1]) << 32
    order = np.argsort(base + matches[:, 2])
    matches, base = matches[order], base[order]
    running_max_end = np.maximum.accumulate(base + matches[:, 3])
    group_starts = np.flatnonzero(
        np.append(True, (base + matches[:, 2])[1:] >= running_max_end[:-1])
    )
    return np.column_stack(
        [matches[group_starts, :3], np.maximum.reduceat(matches[:, 3], group_starts)]
    )
