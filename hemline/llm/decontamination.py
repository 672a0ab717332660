"""Detect and remove benchmark passages in training documents, using only built-in DataFrame functions."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.llm.documents import (
    document_key,
    empty_spans,
    text_or_empty,
    unwrap_row,
    without_spans,
    wrap_row,
)
from hemline.scaling.frames import spread
from hemline.scaling.joins import join_lookup, join_all_matches
from hemline.scaling.scratch import checkpoint

# Texts are scanned in overlapping segments, so exploding to one row per word never copies a whole long text.
_SEGMENT_WORDS = 256
# The first word of each window is hashed into this many buckets, which bounds the size of the broadcast prefix table.
_PREFIX_HASH_BUCKETS = 1 << 17
_ENTRY_BYTES = 16
# Word separators: all non-alphanumeric ASCII characters.
_SYMBOLS = "".join(symbol for symbol in map(chr, range(128)) if not symbol.isalnum())


@dataclass(frozen=True)
class Decontaminator:
    """Detect n-gram overlap between documents and a ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. A document word is a hit if it
    lies within a matched window. A document is contaminated if at least ``1 / tolerance`` of its words are hits.

    The window hashes are broadcast as a set and probed at every word in a single scan of the documents. Only candidate
    matches are then joined to the windows, to verify their text and look up their items. The set never exceeds
    ``max_set_bytes``: beyond that, hashes share entries, and more false positives reach the verification join.

    Null and empty texts have no words and are not contaminated. Long texts are scanned in full, in segments. Items
    without words are ignored, items without an id match but are not listed, and duplicate item ids are listed once.
    Every row is evaluated, including duplicates and rows without an id, and either table may be empty.
    """

    benchmark: DataFrame
    window_words: int = 13
    tolerance: int = 20
    max_set_bytes: int = 64 << 20
    id_column: str = "doc_id"
    text_column: str = "text"

    def report(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit``, the merged ``spans`` of matched words, the sorted ``items`` and ``contaminated``.

        Existing columns with the same names are replaced.
        """
        # Count words before the join, so the text column is not shuffled unless the caller selects it.
        counted = wrap_row(
            docs,
            key=self._key,
            n_words=F.array_size(_normalize_words(text_or_empty(self.text_column))),
        )
        report_columns = {
            "n_words": F.col("n_words").cast("long"),
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "spans": F.coalesce("spans", empty_spans()),
            "items": F.coalesce("items", F.array()),
            "contaminated": F.coalesce("contaminated", F.lit(False)),
        }
        return unwrap_row(
            join_lookup(counted, self._findings(docs), ["key"], "key"), report_columns
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Filter out contaminated rows, leaving the rest unchanged."""
        rejected = (
            self._findings(docs).filter("contaminated").select("key", "contaminated")
        )
        return unwrap_row(
            join_lookup(wrap_row(docs, key=self._key), rejected, ["key"], "key").filter(
                "contaminated IS NULL"
            )
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Return all rows, with matched words removed from their text."""
        joined = join_lookup(
            wrap_row(docs, key=self._key),
            self._findings(docs).select("key", "spans"),
            ["key"],
            "key",
        )
        text = F.col("row")[self.text_column].cast("string")
        separators = "".join(f"\\x{ord(symbol):02x}" for symbol in _SYMBOLS)
        return unwrap_row(
            joined,
            {
                self.text_column: without_spans(
                    text, F.coalesce("spans", empty_spans()), separators
                )
            },
        )

    @property
    def _key(self) -> Column:
        return document_key(self.id_column, self.text_column)

    def _findings(self, docs: DataFrame) -> DataFrame:
        """Return ``spans``, ``n_hit``, ``items`` and ``contaminated`` for each ``key`` with at least one match."""
        texts = spread(
            docs.select(
                self._key.alias("key"), text_or_empty(self.text_column).alias("text")
            )
        )
        windows = checkpoint(self._windows())
        candidates = checkpoint(self._probable_hits(texts, windows).distinct())
        hits = join_all_matches(
            candidates,
            windows.select("passage", "width", "item_id"),
            ["passage"],
            "key",
        )
        merged = _merge_hit_spans(
            hits.filter("width IS NOT NULL").withColumn(
                "end", F.col("start") + F.col("width")
            )
        )
        return merged.withColumn(
            "contaminated", self.tolerance * F.col("n_hit") >= F.col("n_words")
        ).drop("n_words")

    def _windows(self) -> DataFrame:
        """Return the distinct (``item_id``, ``passage``) windows with their ``width``, ``hash`` and ``lead``."""
        size = F.array_size("words")
        width = F.least(size, F.lit(self.window_words))
        windows = F.transform(
            F.sequence(F.lit(1), size - width + 1),
            lambda start: F.slice("words", start, width),
        )
        return (
            self.benchmark.select(
                "item_id", _normalize_words(text_or_empty("text")).alias("words")
            )
            .select("item_id", F.explode(windows).alias("window"))
            .filter(F.array_size("window") > 0)
            .select(
                "item_id",
                F.array_join("window", " ").alias("passage"),
                F.array_size("window").alias("width"),
                F.xxhash64("window").alias("hash"),
                _prefix_hash(F.col("window")[0]).alias("lead"),
            )
            .distinct()
        )

    def _probable_hits(self, texts: DataFrame, windows: DataFrame) -> DataFrame:
        """Return each ``passage`` that passes the Bloom filter, with its ``start``, ``key`` and ``n_words``."""
        max_entries = max(self.max_set_bytes // _ENTRY_BYTES, 1)
        exceeds_capacity = windows.count() > max_entries

        def to_entry_key(hash_col: Column) -> Column:
            return (
                F.pmod(hash_col, F.lit(max_entries)) if exceeds_capacity else hash_col
            )

        hash_set = windows.groupBy(to_entry_key(F.col("hash")).alias("entry")).agg(
            F.bit_or(_bloom_mask("hash")).alias("marks")
        )
        offsets = F.sequence(F.lit(0), F.array_size("words"), F.lit(_SEGMENT_WORDS))
        segments = F.transform(
            offsets,
            lambda offset: F.slice(
                "words", offset + 1, _SEGMENT_WORDS + self.window_words
            ),
        )
        # Prefilter on each window's first word to determine which widths, if any, need hashing at each position.
        prefixes = windows.select("lead", "width").distinct()
        ngram = F.slice("stretch", F.col("offset") + 1, F.col("width"))
        start = F.col("number") * _SEGMENT_WORDS + F.col("offset")
        return (
            texts.select("key", _normalize_words(F.col("text")).alias("words"))
            .select(
                "key",
                F.array_size("words").alias("n_words"),
                F.posexplode(segments).alias("number", "stretch"),
            )
            .select(
                "*",
                F.posexplode(F.slice("stretch", 1, _SEGMENT_WORDS)).alias(
                    "offset", "word"
                ),
            )
            .join(F.broadcast(prefixes), _prefix_hash(F.col("word")) == F.col("lead"))
            .withColumn("hash", F.xxhash64(ngram))
            .join(F.broadcast(hash_set), to_entry_key(F.col("hash")) == F.col("entry"))
            .filter(_bloom_mask("hash").bitwiseAND(F.bitwise_not("marks")) == 0)
            .select(
                "key",
                "n_words",
                start.alias("start"),
                F.array_join(ngram, " ").alias("passage"),
            )
        )


def _prefix_hash(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(_PREFIX_HASH_BUCKETS - 1)


def _bloom_mask(hash_column: str) -> Column:
    """Build a three-bit Bloom filter mask, so an entry shared by several hashes can still reject non-members."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_column}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )


def _normalize_words(text: Column) -> Column:
    """Tokenize text. One ``translate`` call lowercases it and replaces separators, which is far cheaper than regex."""
    normalized = F.translate(
        text,
        string.ascii_uppercase + _SYMBOLS,
        string.ascii_lowercase + " " * len(_SYMBOLS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge hits into ``spans`` per ``key`` and ``n_words``, with the matched word count ``n_hit`` and ``items``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end", "item_id")
    max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = hits.select(
        "key",
        "n_words",
        "item_id",
        F.when(F.col("start") <= prev_max_end, None)
        .otherwise(F.col("start"))
        .alias("start"),
        F.when(F.lead("start").over(window_spec) <= max_end, None)
        .otherwise(max_end)
        .alias("end"),
    )
    return (
        boundaries.groupBy("key", "n_words")
        .agg(
            *(
                F.sort_array(F.collect_list(boundary)).alias(boundary)
                for boundary in ("start", "end")
            ),
            (F.sum("end") - F.sum("start")).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
        .select(
            "key",
            "n_words",
            F.arrays_zip("start", "end").alias("spans"),
            "n_hit",
            "items",
        )
    )
