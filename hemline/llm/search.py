"""Exact top-k inner product search using MaxScore pruning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.errors import InvalidInputError
from hemline.llm.kernels.maxscore import search_shard
from hemline.scaling.ordering import top_k_per_group
from hemline.scaling.scratch import checkpoint


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize a dense vector into a sparse map of index to ``floor(scale * x)``, dropping zero weights.

    Returns null if the vector is null or contains a null, infinite or NaN component.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    entries = F.transform(
        values,
        lambda x, term: F.struct(
            term.alias("term"), F.floor(scale * x).alias("weight")
        ),
    )
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite,
        F.map_from_entries(F.filter(entries, lambda entry: entry["weight"] != 0)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    exclude_self: bool = True,
    shard_rows: int = 15_000,
    block_rows: int = 15_000,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, as ``query_id, rank, vec_id, score``.

    Vectors are maps from integer terms to signed integer weights. Candidates are hash-partitioned into shards of about
    ``shard_rows`` and queries into blocks of at most about ``block_rows``; each task searches one shard for one block.
    Within a task, terms whose score upper bounds cannot beat the query's current k-th best score are non-essential.
    Only the posting lists of essential terms are traversed; the rest are probed for vectors that can still reach the
    top k. The per-shard results are then merged. Nothing is broadcast, and the result is exact.

    Ties are broken by the smaller id. A candidate with no terms in common scores 0, and all candidates are returned if
    there are fewer than ``k``. With ``exclude_self``, a query never matches its own id. Rows with a null id, vector or
    weight are skipped. Both inputs are deduplicated by id, keeping the vector with the smallest hash. The result is
    empty if either input is empty, and other columns are ignored. Raises ``InvalidInputError`` if the weights could
    overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = (
        _prepare_sparse_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    abs_weights = F.transform("weights", lambda weight: F.abs(weight.cast("double")))
    n_queries, max_l1_norm = queries.agg(
        F.count("*"),
        F.max(F.aggregate(abs_weights, F.lit(0.0), lambda acc, x: acc + x)),
    ).first()
    n_candidates, max_abs_weight = candidates.agg(
        F.count("*"), F.max(F.array_max(abs_weights))
    ).first()
    if (max_l1_norm or 0) * (max_abs_weight or 0) >= 2**63:
        raise InvalidInputError(
            "inner products of these weights may not fit in 64 bits; scale them down"
        )

    n_shards = max(math.ceil(n_candidates / shard_rows), 1)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_queries / block_rows), math.ceil(parallelism / n_shards))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_column: str,
        n_buckets: int,
        replica_column: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_column, F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")
        )
        return bucketed.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        ).groupBy("shard", "block")

    id_type = candidates.schema["id"].dataType.simpleString()
    shard_results = (
        bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(bucket_and_replicate(candidates, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            lambda block, shard: search_shard(block, shard, k, exclude_self),
            f"query_id {id_type}, vec_id {id_type}, score long",
        )
    )
    top_results = top_k_per_group(
        shard_results, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_results.select("query_id", "rank", "vec_id", "score")


def _prepare_sparse_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Split valid vectors into term and weight arrays, checkpointing first so the filter does not recompute them."""
    vectors = checkpoint(
        df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    )
    terms, weights = (
        extract("vector").cast("array<long>") for extract in (F.map_keys, F.map_values)
    )
    return vectors.filter(
        F.col("id").isNotNull() & F.forall(weights, lambda weight: weight.isNotNull())
    ).select(
        "id",
        F.xxhash64(terms, weights).alias("version"),
        terms.alias("terms"),
        weights.alias("weights"),
    )
