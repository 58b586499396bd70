"""All addresses, numbers and keys in this module are synthetic or published test values."""

import hashlib
import random
import re

from chartsift.llm.pii import find_personal_data, redact_personal_data
from chartsift.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    get_physical_plan,
    write_corpus,
)
from tests.support.sessions import to_multiset


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 13 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}
REDACTION_CASES = {
    "🙂 Write to zoë or a.b@example.org, please.": "🙂 Write to zoë or <EMAIL>, please.",
    "4111 1111 1111 1111 but not 4111 1111 1111 1112": "<CARD> but not 4111 1111 1111 1112",
    "GB82 WEST 1234 5698 7654 32 OR DE89370400440532013000 OR DE89370400440532013001": (
        "<IBAN> OR <IBAN> OR DE89370400440532013001"
    ),
    "root@192.0.2.1 and 192.0.2.256": "<EMAIL> and 192.0.2.256",
    "Call (202) 555-0143": "Call <LOCAL_PHONE>",
    "Item 202-555-0143": "Item 202-555-0143",
    "SSN 078-05-1120, NHS 943 476 5919": "SSN <SSN>, NHS <NHS_NUMBER>",
    "routing 011000015, routing 011000016": "routing <ROUTING_NUMBER>, routing 011000016",
    'api_key = "made0up1for2the3test4only"': 'api_key = "<SECRET>"',
    "commit made0up1for2the3test4only": "commit made0up1for2the3test4only",
    None: None,
}


def reference_pii_summary(text):
    spans_by_kind = {
        kind: [
            match.span()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
    }
    serialized = ",".join(
        f"{kind}:{start}:{end}"
        for kind, spans in spans_by_kind.items()
        for start, end in spans
    )
    return (
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    ), serialized


def test_common_pii_types_match_python_reference(spark, data_root, tmp_path):
    rng = random.Random(10)
    fragments = [
        *"a@..- +(1_",
        "@b.c",
        "é🙂",
        "0255",
        "256",
        "1.2.3",
        "4111111111111111",
    ]
    texts = [text for (text,) in read_input_rows(data_root, "documents", "text")] + [
        *REDACTION_CASES,
        "",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    actual = sorted(
        personal_data_spans(
            spark, write_corpus(tmp_path, documents=enumerate(texts))
        ).collect()
    )
    for row, text in zip(actual, texts, strict=True):
        expected_summary, expected_spans = reference_pii_summary(text)
        assert row[1:6] == expected_summary, text
        assert row.spans.startswith(expected_spans)
    assert all(
        sum(row[column_index] for row in actual) > 20 for column_index in range(1, 5)
    )


def test_redaction_uses_checksums_and_context(spark, tmp_path):
    docs = documents(spark, tmp_path, enumerate(REDACTION_CASES))
    redacted = redact_personal_data(docs)
    assert [
        text for _, text in sorted(redacted.select("doc_id", "text").collect())
    ] == list(REDACTION_CASES.values())
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(redacted))


def test_context_words_adjust_confidence_score(spark, tmp_path):
    texts = [
        "client 192.0.2.1",
        "192.0.2.1",
        "version 192.0.2.1",
        "client" + " " * 41 + "192.0.2.1",
    ]
    actual = sorted(
        find_personal_data(documents(spark, tmp_path, enumerate(texts))).collect()
    )
    assert [span.score for _, spans in actual for span in spans] == [1.0, 0.7, 0.4, 0.7]


def test_redaction_handles_long_runs_and_many_spans(spark, tmp_path):
    runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a@" + "b." * 150_000 + "c",
        "a" * 300_000,
        "+1" + "(" * 300_000,
    ]
    texts = [f"{run} é x@example.org" for run in runs] + ["é x@example.org " * 40_000]
    redacted = redact_personal_data(documents(spark, tmp_path, enumerate(texts)))
    actual = sorted(redacted.select("doc_id", "text").collect())
    expected = [f"{'<EMAIL>' if '@' in run else run} é <EMAIL>" for run in runs] + [
        "é <EMAIL> " * 40_000
    ]
    assert [text for _, text in actual] == expected


def test_rows_without_pii_are_unchanged(spark, tmp_path):
    docs = documents(spark, tmp_path, EDGE_CASE_ROWS)
    assert to_multiset(redact_personal_data(docs)) == to_multiset(docs)
    assert to_multiset(
        (row.doc_id, len(row.spans)) for row in find_personal_data(docs).collect()
    ) == to_multiset((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS)
