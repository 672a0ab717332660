"""A small test corpus of edge cases. All texts, toxic words and personal data are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC_WORDS = ["grobnik", "snarfle", "dünkelbold"]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "id",
    "number",
    "spans",
    "block",
    "site",
    "count",
    "label",
    "Score",
    "n_words",
    "a.b",
    "_key",
]
_VOCABULARY = [
    a + b
    for a in "ba ke di lö mu na pé ri so tu".split()
    for b in "n t sch que mo rix ł 語 a e".split()
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(_VOCABULARY, k=num_words))


def documents(texts, sources=("web", "web", "books", None)) -> list[tuple]:
    return [
        (n, text, "xx", sources[n % len(sources)], text and len(text) or None)
        for n, text in enumerate(texts)
    ]


def make_edge_case_documents() -> list[tuple]:
    rng = random.Random(7)
    long_text = generate_text(rng, 600)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, rng.randrange(1, 120)) for _ in range(30)]
    texts += [
        f"{generate_text(rng, prefix_length)}\n{passage}\t{generate_text(rng, 9)}"
        for prefix_length in range(20)
    ]
    texts += [
        long_text,
        long_text,
        long_text.upper(),
        long_text + " coda",
        "intro " + long_text,
        long_text.replace(" ", " \r\n"),
    ]
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "One  two",
        "a\u00a0b\u2003c",
        "nul\0byte 😀 İß",
        "la " * 80,
        "x" * 5000,
    ]
    texts.append(generate_text(rng, 30_000))
    rows = documents(texts)
    duplicate_id_rows = [
        (3, generate_text(rng, 50), None, "web", 1),
        (None, generate_text(rng, 40), None, None, None),
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        rows[51],
        *duplicate_id_rows,
        (None, long_text, "xx", "web", None),
        (None,) * 5,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
