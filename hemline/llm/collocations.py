"""Collocation extraction using Rabin-Karp fingerprints of all n-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline import settings
from hemline.llm.blocks import TextBlocks
from hemline.llm.documents import text_or_empty
from hemline.llm.kernels import phrases
from hemline.scaling.joins import join_lookup
from hemline.scaling.ordering import top_k_per_group
from hemline.scaling.scratch import checkpoint

# Dice coefficient, 2a / (l + r), scaled by one million.
_SCORE = "2000000 * CAST(a AS DECIMAL(20)) DIV (CAST(l AS DECIMAL(20)) + r)"
_PHRASE = ["group", "phrase"]


@dataclass(frozen=True)
class CollocationExtractor:
    """Extract phrases of up to ``max_words`` words that occur at least ``min_count`` times per ``group_column`` value.

    Texts are split at line breaks and at ``.,;:!?``, and phrases never cross these boundaries. Words are tokenized on
    spaces and tabs, and ASCII letters are lowercased. Occurrences may overlap.

    1. Each block of texts hashes all its n-grams with polynomial prefix hashes and emits each fingerprint once.
    2. The shuffle sums the counts and routes the frequent fingerprints back to the blocks where they occur.
    3. Only occurrences of frequent fingerprints are materialized as strings and recounted by phrase. A hash collision
       can make a rare phrase look frequent, but the recount drops it, so all counts are exact.

    Null texts are treated as empty, null groups map to ``no_group``, and duplicate rows are each counted. Other columns
    are ignored, and empty input returns no rows. A task needs memory for one block, or for its longest text.
    """

    min_count: int = 30
    max_words: int = 4
    covered_pct: int = 80
    group_column: str = "lang"
    no_group: str = "und"
    text_column: str = "text"

    def __post_init__(self):
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError(
                "a phrase must occur at least once and may have at least two words"
            )

    def frequent_phrases(self, docs: DataFrame) -> DataFrame:
        """Return the ``group``, ``phrase``, ``size`` in words and ``count`` of each frequent phrase.

        The row with the empty phrase holds its group's total word count.
        """
        group = F.coalesce(
            F.col(self.group_column).cast("string"), F.lit(self.no_group)
        )
        texts = docs.select(
            group.alias("group"), text_or_empty(self.text_column).alias("text")
        )
        blocks = TextBlocks(texts, phrases.plain_pieces)
        kernel = phrases.PhraseCounter(self.max_words, blocks.counting)
        return (
            blocks.with_totals(
                kernel.count,
                kernel.materialize,
                phrases.SCHEMA,
                at_least=self.min_count,
            )
            .groupBy("group", F.col("phrase").cast("string").alias("phrase"), "size")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") >= self.min_count)
        )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each collocation's group, ``phrase``, count ``a``, group word count ``n`` and ``score``.

        The score is the minimum Dice coefficient over all two-way splits of the phrase, scaled by one million and
        rounded down. ``l`` and ``r`` are the counts of that split's left and right parts; ties favor the earliest
        split. A phrase is excluded if a single longer frequent phrase accounts for at least ``covered_pct`` percent of
        its occurrences.
        """
        counts = checkpoint(self.frequent_phrases(docs))
        candidates = counts.filter("size > 1").withColumnRenamed("count", "a")
        size, k = F.col("size"), F.col("k")

        splits = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
        split_parts = splits.select(
            "*",
            F.posexplode(F.array(_words(0, k), _words(k, size - k))).alias(
                "side", "part"
            ),
        )
        part_counts = counts.filter(size.between(1, self.max_words - 1)).selectExpr(
            "group", "phrase AS part", "count"
        )
        min_scores = (
            join_lookup(split_parts, part_counts, ["group", "part"], "phrase")
            .repartition(*_PHRASE)
            .groupBy(*_PHRASE, "a", "k")
            .agg(
                F.expr("max(if(side = 0, count, NULL)) AS l"),
                F.expr("max(if(side = 1, count, NULL)) AS r"),
            )
            .groupBy(*_PHRASE, "a")
            .agg(
                F.min(F.struct(F.expr(_SCORE).alias("score"), "k", "l", "r")).alias(
                    "cut"
                )
            )
        )

        slices = [
            (start, length)
            for length in range(2, self.max_words)
            for start in range(self.max_words)
        ]
        subphrases = [
            F.when((size >= start + n) & (size > n), _words(start, n))
            for start, n in slices
        ]
        coverage = (
            candidates.select(
                "group",
                F.explode(F.array(*subphrases).cast("array<string>")).alias("phrase"),
                "a",
            )
            .dropna()
            .groupBy(_PHRASE)
            .agg(F.max("a").cast("decimal(20)").alias("cover"))
        )
        is_covered = 100 * F.col("cover") >= self.covered_pct * F.col("a").cast(
            "decimal(20)"
        )
        filtered = checkpoint(
            min_scores.join(coverage, _PHRASE, "left").filter(
                F.col("cover").isNull() | ~is_covered
            )
        )
        totals = counts.filter("size = 0").selectExpr("group", "count AS n")
        return join_lookup(filtered, totals, ["group"], "phrase").select(
            F.col("group").alias(self.group_column),
            "phrase",
            "a",
            "cut.l",
            "cut.r",
            "n",
            "cut.score",
        )

    def best(self, docs: DataFrame, k: int = 2000) -> DataFrame:
        """Return the top ``k`` :meth:`scores` per group, with ``rank``. Ties are broken by count, then by phrase."""
        scored = self.scores(docs)
        order = [F.desc("score"), F.desc("a"), "phrase"]
        columns = scored.columns[1:]
        rows_per_salt = max(settings.HOT_KEY_ROWS.of(docs.sparkSession), 4 * k)
        # Spark only applies the limit before the shuffle for small k, so salt large groups and reduce them first.
        num_salts = math.ceil(scored.count() / rows_per_salt)
        while num_salts > 1:
            salted = scored.withColumn(
                "piece", F.pmod(F.xxhash64("phrase"), F.lit(num_salts))
            )
            scored = top_k_per_group(salted, [self.group_column, "piece"], order, k)
            num_salts = math.ceil(num_salts * k / rows_per_salt)
        ranked = top_k_per_group(scored, [self.group_column], order, k)
        return ranked.select(self.group_column, F.col("rank").cast("long"), *columns)


def _words(offset: Column | int, length: Column | int) -> Column:
    """Extract ``length`` consecutive words from ``phrase``, starting at the zero-based ``offset``."""
    return F.array_join(F.slice(F.split("phrase", " "), offset + 1, length), " ")
