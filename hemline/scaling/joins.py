"""Left joins that handle skewed join keys.

The right side is checkpointed and measured. If it is small it is broadcast, and skew does not matter.
Otherwise hot keys are detected and salted: the larger side of each hot key is split into salt buckets, and the
other side's rows are replicated to every bucket. All other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline import settings
from hemline.scaling.frames import measure_size_bytes
from hemline.scaling.scratch import checkpoint

# Only the hottest keys are salted. This bounds the size of the broadcast hot-key table, and any remaining key
# holds at most 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 10_000
_MAX_SALT_BUCKETS = 10_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: Column | str,
    counted_in: str | DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have one row per join key.

    ``spread_by`` must vary among rows of ``df`` with the same key, as a row ID does. Salts are derived from it,
    so bucket assignment is deterministic across task retries. To avoid an extra pass over ``df``, supply the row
    count of every potentially hot key through ``counted_in``: either the name of a column in ``lookup_df``, or a
    DataFrame of the key columns followed by the count.
    """
    lookup_df = checkpoint(lookup_df)
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, "left")
    if isinstance(counted_in, DataFrame):
        key_counts = counted_in
    else:
        key_counts = (
            lookup_df.select(*keys, counted_in)
            if counted_in
            else df.groupBy(keys).count()
        )
    return _salted_join(
        df,
        lookup_df,
        keys,
        spread_by,
        key_counts.toDF(*keys, "_left").withColumn("_right", F.lit(1)),
    )


def join_all_matches(
    df: DataFrame, right_df: DataFrame, keys: list[str], spread_by: Column | str
) -> DataFrame:
    """Left-join like :func:`join_lookup`, but allow duplicate and skewed keys on the right side."""
    right_df = checkpoint(right_df.dropna(subset=keys))
    if _fits_broadcast(right_df):
        return df.join(F.broadcast(right_df), keys, "left")
    left_counts = df.groupBy(keys).agg(F.count("*").alias("_left"))
    right_counts = right_df.groupBy(keys).agg(F.count("*").alias("_right"))
    return _salted_join(
        df,
        right_df,
        keys,
        spread_by,
        left_counts.join(right_counts, keys, "left").fillna(1, ["_right"]),
    )


def _fits_broadcast(df: DataFrame) -> bool:
    return measure_size_bytes(df) <= settings.BROADCAST_BYTES.of(df.sparkSession)


def _salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    spread_by: Column | str,
    key_counts: DataFrame,
) -> DataFrame:
    """Left-join with hot keys salted. ``key_counts`` holds each side's row count per key in ``_left`` and ``_right``."""
    tasks_needed = (
        F.col("_left").cast("double")
        * F.col("_right")
        / settings.HOT_KEY_ROWS.of(left_df.sparkSession)
    )
    # Struct fields are compared null-safely, so skew from null keys is salted as well.
    join_key = F.struct(*keys)
    hot_keys_df = checkpoint(
        key_counts.filter(tasks_needed > 1)
        .orderBy(tasks_needed.desc())
        .limit(_MAX_SALTED_KEYS)
        .select(
            join_key.alias("_key"),
            F.least(F.ceil(tasks_needed), F.lit(_MAX_SALT_BUCKETS))
            .cast("int")
            .alias("_pieces"),
            (F.col("_left") < F.col("_right")).alias("_copy_left"),
        )
    )

    def add_salt(
        df: DataFrame, is_replicated: Column, row_key: Column | str, *extra_cols: str
    ) -> DataFrame:
        n_buckets = F.coalesce("_pieces", F.lit(1))
        hashed_salt = F.array(F.pmod(F.xxhash64(row_key), n_buckets).cast("int"))
        salts = F.when(is_replicated, F.sequence(F.lit(0), n_buckets - 1)).otherwise(
            hashed_salt
        )
        annotated_df = df.join(
            F.broadcast(hot_keys_df), join_key == F.col("_key"), "left"
        )
        return annotated_df.select(
            *df.columns, *extra_cols, F.explode(salts).alias("_salt")
        )

    # Row positions in a checkpoint are stable, so these IDs are deterministic and distinguish even duplicate rows.
    indexed_right_df = right_df.withColumn("_row", F.monotonically_increasing_id())
    replicate_left = F.col("_copy_left")
    salted_dfs = add_salt(left_df, replicate_left, spread_by, "_copy_left"), add_salt(
        indexed_right_df, ~replicate_left, "_row"
    )
    joined_df = _sort_merge_join_on_hash(*salted_dfs, [*keys, "_salt"])
    # A replicated left row always matches in some bucket, so drop the false non-matches from empty buckets.
    return joined_df.filter("_row IS NOT NULL OR _copy_left IS NOT TRUE").drop(
        "_salt", "_row", "_copy_left"
    )


def _sort_merge_join_on_hash(
    left_df: DataFrame, right_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Run a left sort-merge join on a hash of ``keys``, since one integer sorts much faster than strings."""
    key_types = [
        field.dataType
        for field in left_df.select(keys).union(right_df.select(keys)).schema
    ]
    right_keys = [f"_right_{key}" for key in keys]

    def hash_keys(names: list[str]) -> Column:
        return F.xxhash64(
            *(F.col(name).cast(data_type) for name, data_type in zip(names, key_types))
        )

    # Also compare the keys, in case of hash collisions. Using BETWEEN for equality keeps them out of Spark's sort order.
    key_conditions = [
        F.col(key).between(F.col(right_key), F.col(right_key))
        for key, right_key in zip(keys, right_keys)
    ]
    left_df, right_df = left_df.select(
        *keys, *left_df.drop(*keys).columns
    ), right_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left_df.join(
        right_df.hint("merge"),
        [hash_keys(keys) == hash_keys(right_keys), *key_conditions],
        "left",
    ).drop(*right_keys)
