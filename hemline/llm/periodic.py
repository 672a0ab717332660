"""Detect and collapse periodic runs: consecutive repeats of a word sequence, as produced by a looping generator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm.documents import (
    text_or_empty,
    unwrap_row,
    without_spans,
    count_span_words,
    wrap_row,
)
from hemline.llm.kernels import diagonals


def find_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add ``runs``: each run's zero-based ``start``, ``length`` and ``period`` in words, sorted by start, then period.

    Words are split on ASCII whitespace and compared without normalisation. A run is a maximal span in which every word
    equals the word one period earlier, using the smallest such period. It covers at least ``min_words`` words and
    ``min_repeats`` periods. Runs may overlap or nest, and there is no limit on the period.

    A run shifted by one period overlaps itself in all but one period. K-grams of that guaranteed overlap are indexed,
    each occurrence is paired with the next one in the same text, and the pair is extended along its diagonal. Tracking
    the furthest position covered at each lag ensures that each run is extended only once. No hashing is used, so the
    result is exact, and a text of n words takes O(log n) sorts regardless of how repetitive it is.

    Rows are processed independently without a shuffle, so ids and duplicate rows have no effect. Null and empty texts
    have no runs, empty input returns no rows, and an existing ``runs`` column is overwritten. Each task must fit its
    longest text in memory.
    """
    return unwrap_row(
        _with_detected_runs(docs, min_words, min_repeats, text_column),
        {"runs": F.col("found.runs")},
    )


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add ``runs`` as in :func:`find_runs`, and remove every word of a run after its first period.

    ``n_dropped`` counts the removed words and overwrites an existing column of that name. The remaining text keeps its
    formatting, and null texts stay null.
    """
    text = F.col("row")[text_column].cast("string")
    spans = F.col("found.echoes")
    updates = {
        text_column: without_spans(text, spans),
        "runs": F.col("found.runs"),
        "n_dropped": count_span_words(spans),
    }
    return unwrap_row(
        _with_detected_runs(docs, min_words, min_repeats, text_column), updates
    )


def _with_detected_runs(
    docs: DataFrame, min_words: int, min_repeats: int, text_column: str
) -> DataFrame:
    if min_words < 1 or min_repeats < 3:
        raise ValueError("a run must have at least one word and three periods")
    find_runs_udf = F.arrow_udf(
        lambda texts: diagonals.find_runs(texts, min_words, min_repeats),
        diagonals.SCHEMA,
    )
    return wrap_row(docs, found=find_runs_udf(text_or_empty(text_column)))
