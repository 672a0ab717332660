"""Near-duplicate detection with SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.draws import uniform
from hemline.llm.components import connected_components
from hemline.llm.documents import document_key, text_or_empty, unwrap_row, wrap_row
from hemline.llm.kernels import vantage
from hemline.llm.kernels.fingerprints import fingerprints
from hemline.scaling.frames import spread
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint
from hemline.settings import SEED

_SAMPLE_PER_SHARD = 64
_MIN_SHARD_ROWS = 4096


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, shard_rows: int = 2_000_000
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect near-duplicates among distinct ``fingerprint`` values.

    The edges have the same connected components as the graph of all pairs within ``max_distance``.

    The top levels of a vantage-point tree are built from 64 sampled fingerprints per shard, and its leaves are shards
    of up to about ``shard_rows``. Each fingerprint is indexed in its own shard and queries any shard its search radius
    overlaps, so the sample only affects load balancing. Each shard runs an exact search on a local tree and emits one
    edge per fingerprint rather than every pair in a group.
    """
    fingerprints_df = checkpoint(fingerprints_df.select("fingerprint"))
    n_rows = fingerprints_df.count()
    parallelism = fingerprints_df.sparkSession.sparkContext.defaultParallelism
    shard_rows = min(shard_rows, max(math.ceil(n_rows / parallelism), _MIN_SHARD_ROWS))
    sample_fraction = _SAMPLE_PER_SHARD / shard_rows if n_rows > shard_rows else 0
    sample = (
        fingerprints_df.filter(
            uniform("fingerprint", "vantage", SEED) < sample_fraction
        )
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    shard_ids = itertools.count()
    tree = vantage.build(
        np.sort(sample).view(np.uint64),
        _SAMPLE_PER_SHARD,
        lambda points: next(shard_ids),
    )
    n_shards = next(shard_ids)
    route = partial(vantage.route, tree=tree, distance=max_distance)
    return (
        fingerprints_df.coalesce(n_shards)
        .mapInArrow(route, "shard int, bounds long, fingerprint long")
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("bounds", "fingerprint")
        .mapInArrow(
            partial(vantage.link_shard, distance=max_distance), "node long, other long"
        )
    )


@dataclass(frozen=True)
class SimHash:
    """Group near-duplicate documents: connected components of fingerprints within Hamming distance ``max_distance``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 hash
    of more than half of the shingles, each ``shingle_words`` words long. A shorter text is a single shingle. Null and
    blank texts have fingerprint 0 and are matched like any other. Fingerprints are deduplicated before the search, so
    a set of exact duplicates costs one row. Texts are not truncated, so a task needs enough memory for its longest one.
    Other columns may have any name, and empty input gives an empty result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = SEED
    shard_rows: int = 2_000_000
    id_column: str = "doc_id"
    text_column: str = "text"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``fingerprint`` and ``component_id`` (smallest id in the group) of every input row.

        Duplicate rows are preserved. Rows with a null id still connect other rows. A group whose ids are all null has
        a null ``component_id``.
        """
        grouped = self._grouped(docs)
        group_stats = grouped.groupBy("root").agg(
            F.min("key.id").alias("first"), F.count("*").alias("size")
        )
        return join_lookup(
            grouped, group_stats.filter("size > 1").drop("size"), ["root"], "key"
        ).select(
            F.col("key.id").alias(self.id_column),
            "fingerprint",
            F.coalesce("first", "key.id").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, the one with the smallest id. Ties and null ids are resolved by hash."""
        grouped = self._grouped(docs)
        group_stats = grouped.groupBy("root").agg(
            F.min("key").alias("first"), F.count("*").alias("size")
        )
        duplicate_keys = (
            join_lookup(
                grouped, group_stats.filter("size > 1").drop("size"), ["root"], "key"
            )
            .filter("first IS NOT NULL")
            .groupBy("key", (F.col("key") == F.col("first")).alias("stays"))
            .count()
            .filter("count > 1 OR NOT stays")
            .drop("count")
        )
        duplicate_keys = checkpoint(duplicate_keys)
        keyed_docs = wrap_row(docs, key=document_key(self.id_column, self.text_column))
        flagged = join_lookup(keyed_docs, duplicate_keys, ["key"], "key")
        if duplicate_keys.filter("stays").isEmpty():
            return unwrap_row(flagged.filter("stays IS NULL"))
        deduplicated = (
            flagged.filter("stays")
            .groupBy("key")
            .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
        )
        return unwrap_row(
            flagged.filter("stays IS NULL")
            .select("row")
            .union(deduplicated.select("row"))
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and ``root``, the smallest fingerprint in its group."""
        shingle_words = self.shingle_words
        seed = self.seed
        fingerprint_udf = F.arrow_udf(
            lambda texts: fingerprints(texts, shingle_words, seed), "long"
        )
        key = document_key(self.id_column, self.text_column)
        texts = spread(
            docs.select(key.alias("key"), text_or_empty(self.text_column).alias("text"))
        )
        fingerprinted = checkpoint(
            texts.select("key", fingerprint_udf("text").alias("fingerprint"))
        )
        edges = find_near_duplicate_edges(
            fingerprinted.select("fingerprint").distinct(),
            self.max_distance,
            self.shard_rows,
        )
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        return join_lookup(fingerprinted, roots, ["fingerprint"], "key").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
