"""Exact substring deduplication across a corpus, using fixed-size blocks as anchors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm import exchange
from hemline.llm.documents import (
    count_words,
    empty_spans,
    unwrap_row,
    without_spans,
    count_span_words,
    wrap_row,
)
from hemline.llm.kernels import packs, repeats
from hemline.scaling.frames import spread
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint


def remove_repeats(
    docs: DataFrame, min_words: int = 35, text_column: str = "text"
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once, within or across documents.

    All occurrences are removed. Text is tokenized on ASCII whitespace and compared without normalization. The text
    column is overwritten, and three added columns describe the original: ``n_words``, ``n_removed``, and ``repeats``,
    the maximal spans of removed words (``start`` is zero-based, ``end`` is exclusive).

    1. Split each text into blocks of half that length, so that any such passage contains a full block. Index these
       anchors by hash, and probe the index with a rolling window at every word.
    2. Extend both sides of every hit to all surrounding windows of ``min_words``, and match those by a BLAKE2 digest
       of their words. Extending all hits of an anchor together avoids quadratic pairwise comparison, and the digest
       discards false positives from the short hash.
    3. Merge overlapping or adjacent matched windows into maximal repeats.

    Ids are not used, so a duplicate row counts as another occurrence of its text. Null and empty texts have no words
    and are left unchanged, and empty input gives an empty result. The added columns overwrite existing columns of the
    same name. A task needs enough memory for one chunk of texts, or for its longest text.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    spark = docs.sparkSession
    block_words = (min_words + 1) // 2
    # Checkpoint so that the generated row ids stay stable across passes and task retries.
    indexed_docs = checkpoint(
        spread(wrap_row(docs)).withColumn("number", F.monotonically_increasing_id())
    )
    text = F.col("row")[text_column].cast("string")
    texts = indexed_docs.select("number", text.alias("text"))
    n_buckets = exchange.bucket_count(spark, exchange.text_bytes(texts))
    chunk_bytes = exchange.CHUNK_BYTES.of(spark)
    anchor_layout, digest_layout, hit_layout = (
        packs.PackLayout(fields, ("row",), n_buckets, exchange.FAN_OUT.of(spark))
        for fields in (
            repeats.ANCHOR_FIELDS,
            repeats.DIGEST_FIELDS,
            repeats.POSITION_FIELDS,
        )
    )

    def find_matching_spans(
        windows: DataFrame, layout: packs.PackLayout, lookback: int, length: int
    ) -> DataFrame:
        by_hash = exchange.shuffle_packs(windows, layout, repeats.combine).groupBy(
            "part"
        )
        hits = by_hash.applyInArrow(
            lambda bucket: repeats.match(bucket, layout, hit_layout), packs.SCHEMA
        )
        by_row = exchange.shuffle_packs(hits, hit_layout).groupBy("part")
        schema = "number long, spans array<struct<start: int, end: int>>"
        return by_row.applyInArrow(
            lambda bucket: repeats.merge_hits(bucket, hit_layout, lookback, length),
            schema,
        )

    probe = partial(
        repeats.anchor_windows,
        layout=anchor_layout,
        block=block_words,
        chunk_bytes=chunk_bytes,
    )
    candidate_starts = find_matching_spans(
        texts.mapInArrow(probe, packs.SCHEMA),
        anchor_layout,
        lookback=min_words - block_words,
        length=1,
    )

    extend = partial(
        repeats.extended_windows,
        layout=digest_layout,
        width=min_words,
        chunk_bytes=chunk_bytes,
    )
    candidate_texts = join_lookup(texts, candidate_starts, ["number"], "number").filter(
        "spans IS NOT NULL"
    )
    duplicate_spans = find_matching_spans(
        candidate_texts.mapInArrow(extend, packs.SCHEMA),
        digest_layout,
        lookback=0,
        length=min_words,
    )

    spans = F.coalesce("spans", empty_spans())
    return unwrap_row(
        join_lookup(indexed_docs, duplicate_spans, ["number"], "number"),
        {
            text_column: without_spans(text, spans),
            "n_words": count_words(F.coalesce(text, F.lit(""))),
            "n_removed": count_span_words(spans),
            "repeats": spans,
        },
    )
