"""Misra-Gries heavy-hitters summary of the phrases in a partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SUMMARY = pa.schema(
    {
        "rented_for": pa.string(),
        "phrase": pa.string(),
        "seen": pa.int64(),
        "credit": pa.int64(),
    }
)
_BATCHES_PER_MERGE = 25


def summarize_phrases(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Reduce (occasion, phrase) rows to at most ``counters`` phrases per occasion.

    ``seen`` counts a phrase's occurrences since it last entered the summary, so it undercounts by at most
    ``n / (counters + 1)``, where ``n`` is the occasion's row count. An extra row with a null phrase reports ``n``.
    """
    summary = _SUMMARY.empty_table()
    row_counts = Counter()
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        table = pa.Table.from_batches(chunk)
        row_counts.update(
            {
                entry["values"]: entry["counts"]
                for entry in pc.value_counts(table[0]).to_pylist()
            }
        )
        ones = pa.repeat(1, len(table))
        merged = (
            pa.concat_tables(
                [summary, pa.table([*table.columns, ones, ones], schema=_SUMMARY)]
            )
            .group_by(["rented_for", "phrase"], use_threads=False)
            .aggregate([("seen", "sum"), ("credit", "sum")])
        )
        summary = _shrink(merged.rename_columns(_SUMMARY.names), counters)
    yield from summary.drop_columns("credit").to_batches()
    if row_counts:
        null_phrases = pa.nulls(len(row_counts), pa.string())
        yield pa.record_batch(
            {
                "rented_for": list(row_counts),
                "phrase": null_phrases,
                "seen": list(row_counts.values()),
            }
        )


def _shrink(summary: pa.Table, counters: int) -> pa.Table:
    """Keep the top ``counters`` phrases per occasion by ``credit``, decrementing each by the largest evicted value."""
    summary = summary.sort_by([("rented_for", "ascending"), ("credit", "descending")])
    group_ids = pc.dictionary_encode(
        summary["rented_for"].combine_chunks()
    ).indices.to_numpy()
    ranks = np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
    counts = summary["credit"].to_numpy()
    decrements = np.zeros(len(group_ids), np.int64)
    decrements[group_ids[ranks == counters]] = counts[ranks == counters]
    return summary.set_column(
        3, "credit", pa.array(counts - decrements[group_ids])
    ).filter(ranks < counters)
