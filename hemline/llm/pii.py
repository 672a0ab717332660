"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over each text finds anchors: at-signs, digits, URL schemes and keywords. A small parser
then expands each anchor to the boundaries of a value and validates it. No shuffle is needed. The supported kinds are:

- ``email``: a local part, ``@`` and a domain containing a dot.
- ``ip``: four dot-separated numbers, each at most 255.
- ``card``: 12 to 19 digits, optionally separated by single spaces or hyphens, that pass the Luhn check.
- ``phone``: ``+`` and 9 to 15 digits, optionally with spaces, brackets, dots or hyphens.
- ``ipv6``: colon-separated groups of hexadecimal digits that form a valid address.
- ``login``: the ``user:password`` of a URL.
- ``secret``: a value assigned to a password, token or key, or following "Bearer", unless it is a plain word.
- ``account``: an IBAN with valid check digits, or 7 to 20 digits after a keyword such as "account" or "SSN".
- ``address``: a house number and a capitalised street name, which may end in an abbreviation such as "St.".

Within a kind, candidates are matched left to right without overlap, and no part of a rejected candidate is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm.documents import text_or_empty, unwrap_row, wrap_row
from hemline.llm.kernels import anchors

KINDS = anchors.KINDS


def find_pii(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``pii``: the spans (``kind``, ``start``, ``end``) found in each text, sorted by start, then kind.

    Offsets are in code points, with the end exclusive. Spans of different kinds may overlap. Null and empty texts have
    no spans, and long texts are scanned in full in linear time. Rows are processed independently, so duplicate rows,
    null ids and empty input need no special handling. An existing ``pii`` column is overwritten.
    """
    pii_udf = F.arrow_udf(
        lambda texts: anchors.find_spans(texts),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return unwrap_row(
        wrap_row(docs, pii=pii_udf(text_or_empty(text_column))), {"pii": F.col("pii")}
    )


def redact_pii(
    docs: DataFrame,
    kinds: Sequence[str] = KINDS,
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span of the given ``kinds`` with a tag such as ``<EMAIL>``; overlapping spans share the first tag.

    Texts without a match, including nulls, are unchanged. ``length_column`` names a character count column to update
    for redacted rows.
    """
    kinds = tuple(kinds)
    if not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"kinds must be some of {', '.join(KINDS)}")
    redact_udf = F.arrow_udf(lambda texts: anchors.redact(texts, kinds), "string")
    updates = {text_column: F.col("redacted")}
    if length_column:
        updates[length_column] = F.length("redacted")
    rows = wrap_row(docs, redacted=redact_udf(text_or_empty(text_column)))
    return unwrap_row(
        rows,
        {
            name: F.coalesce(updated, F.col("row")[name])
            for name, updated in updates.items()
        },
    )
