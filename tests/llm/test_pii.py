"""Tests for PII detection and redaction. All addresses, numbers and credentials are fictitious."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from hemline.llm.kernels import anchors
from hemline.llm.pii import find_pii, redact_pii
from tests.llm.corpus import to_multiset, documents, with_conflicting_columns


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            int(d)
            for i, digit in enumerate(digits[::-1])
            for d in str(int(digit) << i % 2)
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def find_spans_with_regex(text: str) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_anchor_expansion_matches_regex_scan():
    rng = random.Random(6)
    fragments = [
        *"0125...@@++ -()a_Zé😀İ٣\n",
        "255",
        "256",
        "007",
        "1.2",
        ".3.4",
        "b.c",
        "0000 0000",
        "4242",
        "+49 30",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    all_spans = anchors.find_spans(pa.array(texts)).to_pylist()
    actual = [
        [span for span in spans if span["kind"] in PATTERNS] for spans in all_spans
    ]
    assert actual == [find_spans_with_regex(text) for text in texts]
    assert {span["kind"] for spans in actual for span in spans} == set(PATTERNS)


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "+1",
        "a",
        "token=",
        "://a:",
        "1 ",
        " Road",
        "iban ",
        ":1",
        "AB12",
    ],
)
def test_long_runs_of_anchors_take_linear_time(unit):
    assert len(anchors.find_spans(pa.array([unit * 100_000]))) == 1


def test_redacts_known_examples(docs_of):
    expected = {
        "😀 ann.b@mail.example, 10.0.0.255 or 10.0.0.256.": "😀 <EMAIL>, <IP> or 10.0.0.256.",
        "4242-4242-4242-4242, 4242424242424241": "<CARD>, 4242424242424241",
        "call +1 (555) 555-0100 or +1 2": "call <PHONE> or +1 2",
        "root@10.0.0.1 left": "<EMAIL> left",
        "ftp://ann:pw@host/ http://host:80/a@b": "ftp://<LOGIN>@host/ http://host:80/a@b",
        'API_KEY = "abc123def", a secret: nothing.': 'API_KEY = "<SECRET>", a secret: nothing.',
        "IBAN GB82 WEST 1234 5698 7654 32, IBAN GB83WEST12345698765432": "IBAN <ACCOUNT>, IBAN GB83WEST12345698765432",
        "SSN: 000-12-3456, account no. 12": "SSN: <ACCOUNT>, account no. 12",
        "at 12 Nowhere Hill Road, 3 miles of road": "at <ADDRESS>, 3 miles of road",
        "pay to GB82WEST12345698765432 at 12 Main St. now": "pay to <ACCOUNT> at <ADDRESS> now",
        f"7 {'Very' * 30} Long Lane": "<ADDRESS>",
        "Bearer abc123.def456.ghi789. A bearer of news": "Bearer <SECRET>. A bearer of news",
        "[2001:db8::7]:80 at 12:30:45, Face::add, a[1::2]": "[<IPV6>]:80 at 12:30:45, Face::add, a[1::2]",
        None: None,
    }
    docs = with_conflicting_columns(docs_of(documents(expected)))
    redacted_df = redact_pii(docs, length_column="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert to_multiset(redacted_df) == to_multiset(
        with_conflicting_columns(docs_of(documents(expected.values())))
    )
    assert (
        redact_pii(docs, ["ip"]).filter("doc_id = 3").first().text == "root@<IP> left"
    )
    assert find_pii(docs).filter("doc_id = 3").first().pii == [
        ("email", 0, 13),
        ("ip", 5, 13),
    ]


def test_edge_case_rows_without_pii_are_unchanged(odd_docs, odd_rows):
    assert to_multiset(redact_pii(odd_docs, length_column="n_chars")) == to_multiset(
        odd_docs
    )
    assert [row.pii for row in find_pii(odd_docs).collect()] == [[]] * len(odd_rows)
    with pytest.raises(ValueError):
        redact_pii(odd_docs, ["name"])
