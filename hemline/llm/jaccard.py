"""Exact Jaccard similarity self-join of documents over their shingle sets, using prefix trees."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.llm.blocks import TextBlocks
from hemline.llm.components import connected_components
from hemline.llm.documents import text_or_empty
from hemline.llm.kernels import shingles, trie
from hemline.llm.kernels.tokens import lower_ascii
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint

_DIGEST_BYTES = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle set holds the 64-bit hashes of all n-grams of
    ``shingle_words`` words; a shorter text forms a single shingle.

    1. Count shingles across the corpus and sort them by ascending frequency. For shingles unique to one text, only
       their number is retained, which prunes most documents. Texts with the same set size and shared shingles have the
       same matches, so they are collapsed into one *node*.
    2. Apply prefix filtering: linked sets must share a shingle in their short prefixes. Each such shingle is assigned
       a ``home``, the smallest node with that shingle in its prefix, and a set is shuffled once to each of its homes.
       Boilerplate sorts last, so it appears in few prefixes. A home with more than ``tile_sets`` sets or
       ``tile_shingles`` shingles is split into tiles.
    3. Index each tile's sets in a trie and probe it with all of them in one traversal. The overlap with a common prefix
       is computed once, and a subtree is pruned as soon as the remaining lengths cannot reach the threshold.
    4. Emit one row per linked set in each tile, rather than one per pair, and compute connected components from them.

    No size limit drops links. Because every link is counted, the cost of a group of distinct near-duplicates is
    quadratic in its size, and is distributed across tiles. A task holds one block, one tile, or its longest text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_sets: int = 1024
    tile_shingles: int = 1 << 18
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``n_links``.

        ``n_links`` counts the other rows linked to it, including exact copies and duplicate rows. Null and blank texts
        have empty sets and no links. Rows with a null id are linked like any other, and a component containing only
        such rows has a null ``component_id``. Other columns are ignored, and empty input produces empty output.
        """
        text = text_or_empty(self.text_column)
        texts = docs.select(
            F.col(self.id_column).alias("id"),
            _digest(text).alias("key"),
            text.alias("text"),
        )
        rows = checkpoint(
            join_lookup(
                texts.drop("text"), self._linked_texts(texts.drop("id")), ["key"], "id"
            )
        )
        min_ids = (
            rows.dropna(subset="root")
            .groupBy("root")
            .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        )
        return join_lookup(rows, min_ids.filter("n > 1"), ["root"], "id").select(
            F.col("id").alias(self.id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("first", "id").alias("component_id"),
            "n_links",
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _linked_texts(self, texts: DataFrame) -> DataFrame:
        """Return ``size``, ``n_links`` and the component label ``root`` (null for an empty set) for each ``key``."""
        blocks = TextBlocks(texts, lower_ascii)
        ratio = self._ratio
        kernel = shingles.ShingleCounter(self.shingle_words, ratio, blocks.counting)
        signature = F.when(
            F.col("n_shared") > 0, _digest(F.expr("binary(size || ':') || shingles"))
        )
        ordered = blocks.with_totals(kernel.count, kernel.order, shingles.SCHEMA)
        sets = checkpoint(
            ordered.withColumns(
                {"number": F.monotonically_increasing_id(), "shape": signature}
            )
        )

        nodes = sets.dropna(subset="shape").groupBy("shape")
        nodes = nodes.agg(
            F.min("number").alias("node"), F.sum("copies").alias("weight")
        )
        sets = join_lookup(sets, nodes, ["shape"], "number")
        links = checkpoint(self._links(sets.filter("number = node")))
        node_stats = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_stats = node_stats.join(connected_components(links), "node", "left")

        size = F.col("size")
        shared = F.col("n_shared")
        n_links = F.col("n_links")
        # Texts in the same node overlap only in their shared shingles, which may not be enough to reach the threshold.
        is_clique = (shared > 0) & (
            shared * ratio.denominator >= (2 * size - shared) * ratio.numerator
        )
        root = F.when(is_clique | n_links.isNotNull(), F.coalesce("root", "node")).when(
            size > 0, F.col("number")
        )
        clique_size = (
            F.when(is_clique, F.col("weight"))
            .when(size > 0, F.col("copies"))
            .otherwise(1)
        )
        return join_lookup(
            sets.drop("shingles", "prefix"), node_stats, ["node"], "number"
        ).select(
            "key",
            "size",
            root.alias("root"),
            (clique_size - 1 + F.coalesce(n_links, F.lit(0))).alias("n_links"),
        )

    def _links(self, nodes: DataFrame) -> DataFrame:
        """Return edges (``node``, ``other``) spanning all linked nodes; ``n_links`` sums to each node's match count."""
        postings = nodes.select(
            "node", "n_shared", F.posexplode("prefix").alias("place", "shingle")
        )
        homes = (
            postings.groupBy("shingle")
            .agg(F.min("node").alias("home"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        members = checkpoint(
            join_lookup(postings, homes, ["shingle"], "node", counted_in="n")
            .filter("home IS NOT NULL")
            .groupBy("node", "n_shared", "home")
            .agg(F.collect_list("place").alias("owned"))
        )
        n_splits = F.ceil(
            F.greatest(
                F.count("*") / self.tile_sets, F.sum("n_shared") / self.tile_shingles
            )
        )
        sizes = members.groupBy("home").agg(
            F.least(n_splits, F.count("*")).alias("pieces"), F.count("*").alias("n")
        )
        n_splits = F.coalesce("pieces", F.lit(1))
        split = F.col("piece")
        other = F.col("other")
        tile = F.struct(
            "home",
            F.least(split, other).alias("low"),
            F.greatest(split, other).alias("high"),
        )
        return (
            join_lookup(
                members, sizes.filter("pieces > 1"), ["home"], "node", counted_in="n"
            )
            .join(nodes.select("node", "weight", "size", "shingles"), "node")
            .withColumn("piece", F.pmod(F.xxhash64("node"), n_splits))
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_splits - 1)))
            .withColumns(
                {"tile": tile, "indexed": split <= other, "probes": split >= other}
            )
            .select(
                "tile",
                "indexed",
                "probes",
                "node",
                "weight",
                "size",
                "shingles",
                "owned",
            )
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(partial(trie.join_tiles, threshold=self._ratio), trie.SCHEMA)
        )


def _digest(value: Column) -> Column:
    return F.unhex(F.left(F.sha2(value, 256), F.lit(2 * _DIGEST_BYTES)))
