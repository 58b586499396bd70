from itertools import product
from re import _parser

import pyarrow as pa
import pytest

from chartsift.llm.license_signatures import STANDARD_SIGNATURES, Signature
from chartsift.llm.licenses import Match, LicenseScanner, resolve_overlaps
from chartsift.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    read_input_rows,
    write_corpus,
)
from tests.support.sessions import to_multiset

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LICENSE_CASES = {
    "Released under the MIT License.": "mit",
    "Er kam mit dem Zug, and Apache helicopters flew by.": "",
    "// SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": "classpath-exception,gpl-2+",
    "Licensed under the GNU Lesser General Public License, version 2.1.": "lgpl-2.1",
    "the GNU Affero General Public License as published by the Free Software Foundation, either version 3": "agpl-3+",
    "Dual-licensed: BSD 3-Clause or Apache-2.0.": "apache-2,bsd-3-clause",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
    "See https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-nc-sa",
    "This is not licensed under the GNU General Public License.": "",
    "It is GPLv3 compatible.": "",
    "Copyright © 2021 Someone. Tous droits réservés.": "all-rights-reserved,copyright",
}


def reference_license_summary(text):
    words = alphanumeric_words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_detects_base_phrases_at_any_position(spark, data_root, tmp_path):
    rows = [
        *read_input_rows(data_root, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(LICENSE_CASES, 5000),
    ]
    rows += [
        (6000, "CC_BY_NC " * 20_000),
        (6001, "not under the MIT\nlicense"),
        (6002, "xcc by nc, cc by ncé"),
    ]
    actual = document_licenses(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (doc_id, *reference_license_summary(text)) for doc_id, text in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
        assert (row.score > 0) == bool(row.labels)


@pytest.mark.parametrize(("text", "labels"), LICENSE_CASES.items())
def test_prefers_most_specific_license_match(text, labels):
    _, (detections,) = LicenseScanner(STANDARD_SIGNATURES).scan(pa.array([text]))
    assert (
        ",".join(sorted({detection["label"] for detection in detections.as_py()}))
        == labels
    )


def test_resolves_overlaps_by_priority_and_containment():
    def make_match(label, start, end, priority, pinned=False):
        return Match(start, end, Signature(label, "", "", priority, 1.0, pinned))

    matches = [
        make_match("contained", 1, 3, 2),
        make_match("long", 0, 4, 2),
        make_match("same place but later", 0, 4, 2),
        make_match("overlapping peer", 3, 6, 2),
        make_match("outranked", 5, 9, 1),
        make_match("pinned", 2, 3, 0, pinned=True),
        make_match(None, 10, 14, 9),
        make_match("denied", 11, 13, 2),
    ]
    assert [match.signature.label for match in resolve_overlaps(matches)] == [
        "long",
        "pinned",
        "overlapping peer",
    ]


def wordings(parsed_pattern):
    """Expand a parsed regex into strings, using one character per range and at most one repetition per quantifier."""
    alternatives = []
    for opcode, value in parsed_pattern:
        match opcode.name:
            case "LITERAL":
                alternatives.append([chr(value)])
            case "BRANCH":
                alternatives.append(
                    [text for branch in value[1] for text in wordings(branch)]
                )
            case "MAX_REPEAT" | "MIN_REPEAT":
                alternatives.append(wordings(value[2]) + [""] * (value[0] == 0))
            case "IN":
                alternatives.append(
                    [
                        chr(member if kind.name == "LITERAL" else member[0])
                        for kind, member in value
                    ]
                )
            case "NOT_LITERAL":
                alternatives.append(["x"])
    return list(map("".join, product(*alternatives)))


def test_every_signature_match_contains_a_keyword():
    texts_without_keywords = [
        text
        for signature in STANDARD_SIGNATURES
        for text in wordings(_parser.parse(signature.pattern))
        if set(text.split()).isdisjoint(signature.keywords.split())
    ]
    assert texts_without_keywords == []
