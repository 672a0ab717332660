"""Partition a corpus into bounded-size blocks and look up corpus-wide counts for each block's n-grams."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm import exchange
from hemline.llm.kernels import packs
from hemline.llm.kernels.counting import TreeAggregation, squeeze


class TextBlocks:
    """Deduplicated rows of ``texts`` with a ``copies`` count, hash-partitioned into blocks of about one chunk each.

    The ``text`` column is preprocessed with ``prepare`` and compressed for the shuffle; duplicates are merged before
    and after the shuffle. A block depends only on its rows, so a retried task produces the same keys.
    """

    def __init__(
        self, texts: DataFrame, prepare: Callable[[pa.Array], Iterable[bytes]]
    ):
        spark = texts.sparkSession
        min_blocks = exchange.bucket_count(spark, exchange.text_bytes(texts))
        fan_out = exchange.FAN_OUT.of(spark)
        depth = next(
            depth for depth in itertools.count(1) if fan_out**depth >= min_blocks
        )
        self.counting = TreeAggregation(
            next(width for width in itertools.count(1) if width**depth >= min_blocks),
            depth,
        )

        template_df = texts.drop("text").withColumns(
            {"text": F.lit(b""), "copies": F.lit(0).cast("long")}
        )
        keys = template_df.drop("copies").columns
        self._rows = (
            texts.mapInArrow(
                partial(squeeze, prepare=prepare), template_df.schema.toNullable()
            )
            .withColumn(
                "block",
                F.pmod(F.xxhash64(*keys), F.lit(self.counting.blocks)).cast("int"),
            )
            .repartition("block")
            .groupBy("block", *keys)
            .agg(F.sum("copies").alias("copies"))
        )

    def with_totals(
        self,
        count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        finalize: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
        at_least: int | None = None,
    ) -> DataFrame:
        """Apply ``finalize`` to each block and the corpus-wide totals of the sorted keys ``count_keys`` found in it.

        With ``at_least``, each total becomes 1 if it meets that threshold and 0 otherwise, which takes a bit instead
        of a byte.
        """
        tree = self.counting
        blocks = self._rows.groupBy("block")

        def aggregate_level(partials: DataFrame, level: int) -> DataFrame:
            return partials.groupBy("part").applyInArrow(
                lambda bucket: tree.forward(bucket, level), packs.SCHEMA
            )

        leaves = blocks.applyInArrow(
            lambda block: tree.send(block["block"][0].as_py(), *count_keys(block)),
            packs.SCHEMA,
        )
        *lower_levels, top_level = itertools.accumulate(
            range(1, tree.levels), aggregate_level, initial=leaves
        )
        totals_df = top_level.groupBy("part").applyInArrow(
            lambda bucket: tree.answer(bucket, None, at_least), packs.SCHEMA
        )
        for partials in reversed(lower_levels):
            cogrouped = partials.groupBy("part").cogroup(totals_df.groupBy("part"))
            totals_df = cogrouped.applyInArrow(
                lambda bucket, totals: tree.answer(bucket, totals), packs.SCHEMA
            )
        blocks_with_totals = blocks.cogroup(totals_df.groupBy("part"))
        return blocks_with_totals.applyInArrow(
            lambda block, totals: finalize(block, tree.totals(totals)), schema
        )
