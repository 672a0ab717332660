"""Shuffle small per-word records of a corpus in compressed batches (packs)."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.kernels import packs
from hemline.settings import ConfigLimit

# Bytes of text that a task holds as arrays at a time, which is also the amount of text whose records go to one bucket.
# A Python worker needs about forty times this much memory.
CHUNK_BYTES = ConfigLimit("spark.hemline.chunkBytes", 4 << 20)
# Maximum number of packs per chunk. Larger bucket counts require additional shuffle stages.
FAN_OUT = ConfigLimit("spark.hemline.fanOut", 8192)


def text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, including one separator byte per row."""
    return texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def bucket_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the number of buckets for ``total_bytes`` of text: one per chunk, and at least one per core."""
    return max(
        math.ceil(total_bytes / CHUNK_BYTES.of(spark)),
        spark.sparkContext.defaultParallelism,
    )


def shuffle_packs(
    packed: DataFrame, layout: packs.PackLayout, combine: packs.Combiner | None = None
) -> DataFrame:
    """Repartition packs by bucket. In the result, ``part`` holds the bucket ID.

    Splitting a chunk into millions of packs would leave one record per pack. Instead, each shuffle stage narrows the
    bucket range by the layout's fan-out, and packs from many chunks are merged between stages. During the merge,
    ``combine`` pre-aggregates keys emitted by many chunks. Salting spreads each range across many tasks. Both salting
    and merging are independent of row order, so a retried task routes every record the same way.
    """
    num_partitions = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for width, next_width in zip(layout.widths, layout.widths[1:]):
        salt = F.pmod(
            F.hash("salt"),
            F.lit(math.ceil(4 * num_partitions * width / layout.buckets)),
        )
        salted = (
            packed.withColumn("salt", salt)
            .repartition("part", "salt")
            .sortWithinPartitions(packed.columns)
        )
        packed = salted.mapInArrow(
            partial(layout.repack, width=next_width, combine=combine), packs.SCHEMA
        )
    return packed.repartition("part")
