"""Column expressions for documents and their words."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word separators, written as the body of a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def wrap_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct, so their names cannot collide with the added ``extra_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unwrap_row(df: DataFrame, results: dict[str, Column] | None = None) -> DataFrame:
    """Flatten the ``row`` struct. Each column in ``results`` replaces the one with the same name, or is appended."""
    new_columns = {
        name.lower(): column.alias(name) for name, column in (results or {}).items()
    }
    columns = [
        new_columns.pop(name.lower(), F.col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*columns, *new_columns.values())


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Null ids sort last."""
    key = F.col(id_column)
    return F.struct(
        key.isNull().alias("no_id"),
        key.alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("digest"),
    )


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Literal replacements and a literal split are cheaper than a regex."""
    for space in string.whitespace.replace(" ", ""):
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_words(text: Column) -> Column:
    return F.array_size(split_words(text)).cast("long")


def empty_spans() -> Column:
    return F.array().cast("array<struct<start: int, end: int>>")


def count_span_words(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def without_spans(text: Column, spans: Column, separators: str = WHITE_SPACE) -> Column:
    """Remove the words in sorted, disjoint ``spans`` from the text, along with their trailing separators."""
    gap_starts = F.concat(F.array(F.lit(0)), spans["end"])

    def drop_span_tokens(tokens: Column) -> Column:
        gap_ends = F.concat(spans["start"], F.array(F.array_size(tokens)))
        return F.flatten(
            F.zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(tokens, start + 1, end - start),
            )
        )

    # A single-element array binds the tokens to a lambda variable, so the text is tokenized once, not once per span.
    tokens = F.array(
        F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    )
    cleaned = F.concat(
        F.regexp_extract(text, f"^[{separators}]*", 0),
        F.array_join(F.transform(tokens, drop_span_tokens)[0], ""),
    )
    return F.when(F.array_size(spans) > 0, cleaned).otherwise(text)
