"""Build style profiles and score products against them by cosine similarity.

A style profile (the ``taste`` column) is the mean embedding of the products rented by an owner, usually a context.
With few owners, the dense path groups rows by product and processes each embedding once, in a matrix multiplication.
With more, the join path computes the same results by joining an embedding to every owner-product pair.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline import settings
from hemline.functions.keys import PAIR_KEYS
from hemline.kernels import vectors as kernel
from hemline.operators.collaborative import RentalHistory, has_pair_keys
from hemline.operators.encoding import DIMENSIONS
from hemline.operators.similarity import all_cosines, closest_products
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint


def build_style_profiles_by_join(
    shares: DataFrame, vectors: DataFrame, as_sums: bool = False
) -> DataFrame:
    """Aggregate rows of ``owner``, ``product_code`` and count ``n`` into a total ``n`` and a ``taste`` per owner.

    Products without an embedding are ignored. Scales to any number of owners. With ``as_sums``, profiles are not divided
    by ``n``: cosine similarities are unchanged, and the result can be passed to :func:`sum_style_profiles`.
    """
    weight = F.col("n").cast("double")
    vector_sum = vector_to_array(F.col("summed"))
    return (
        join_lookup(shares, vectors, ["product_code"], spread_by="owner")
        .filter(F.col("embedding").isNotNull())
        .groupBy("owner")
        .agg(
            F.sum("n").alias("n"),
            Summarizer.sum(array_to_vector(F.col("embedding")), weight).alias("summed"),
        )
        .select(
            "owner",
            "n",
            (
                vector_sum if as_sums else F.transform(vector_sum, lambda x: x / weight)
            ).alias("taste"),
        )
    )


def _build_style_profiles_dense(
    shares: DataFrame, vectors: DataFrame, owners: pa.Array, as_sums: bool = False
) -> DataFrame:
    """Dense version of :func:`build_style_profiles_by_join`. Needs few ``owners`` to bound the list collected per product."""
    schema = f"owner {dict(shares.dtypes)['owner']}, n bigint, vector_sum array<double>"
    sorted_means = F.sort_array(F.collect_list(F.struct("dimension", "mean")))
    partial_sums = (
        shares.groupBy("product_code")
        .agg(F.collect_list(F.struct("owner", "n")).alias("shares"))
        .join(vectors, "product_code")
        .select("shares", "embedding")
        .mapInArrow(partial(kernel.sum_by_owner, owners=owners), schema)
    )
    if as_sums:
        return sum_style_profiles(partial_sums.withColumnRenamed("vector_sum", "taste"))
    return (
        partial_sums.repartition("owner")
        .select("owner", "n", F.posexplode("vector_sum").alias("dimension", "value"))
        .groupBy("owner", "dimension")
        .agg(F.sum("n").alias("n"), (F.sum("value") / F.sum("n")).alias("mean"))
        .groupBy("owner")
        .agg(F.max("n").alias("n"), sorted_means["mean"].alias("taste"))
    )


def _collect_owners_if_small(owners: DataFrame) -> pa.Array | None:
    """Collect the distinct values of a single-column DataFrame, or return None if they exceed the dense path's limit."""
    limit = settings.DENSE_CONTEXTS.of(owners.sparkSession)
    distinct_owners = owners.distinct().limit(limit + 1).toArrow()
    return (
        distinct_owners[0].combine_chunks() if len(distinct_owners) <= limit else None
    )


def build_style_profiles(
    shares: DataFrame, vectors: DataFrame, as_sums: bool = False
) -> DataFrame:
    """Like :func:`build_style_profiles_by_join`, but choose the dense or join path based on the number of owners."""
    owners = _collect_owners_if_small(shares.select("owner"))
    if owners is None:
        return build_style_profiles_by_join(shares, vectors, as_sums)
    return _build_style_profiles_dense(shares, vectors, owners, as_sums)


def sum_style_profiles(partial_sums: DataFrame) -> DataFrame:
    """Sum ``n`` and ``taste`` per ``owner``. The input profiles must be partial sums, not means."""
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("taste"))))
    return partial_sums.groupBy("owner").agg(
        F.sum("n").alias("n"), vector_sum.alias("taste")
    )


def with_profile_score(
    pairs: DataFrame, tastes: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Like :func:`with_style_score`, but with precomputed profiles whose ``owner`` is a context. Safe for expensive ``pairs``."""
    tastes = checkpoint(tastes.select("owner", "taste"))
    if _collect_owners_if_small(tastes.select("owner")) is None:
        return _score_by_join(pairs, tastes, vectors)
    return _score_dense(pairs, tastes.toArrow(), vectors)


def with_style_score(
    pairs: DataFrame, history: RentalHistory, vectors: DataFrame
) -> DataFrame:
    """Add the cosine similarity of each pair's product embedding and context profile, or 0 if either is missing."""
    rental_counts = history.totals.filter(has_pair_keys()).select(
        F.col("context").alias("owner"), "product_code", F.col("n_rentals").alias("n")
    )
    contexts = _collect_owners_if_small(
        rental_counts.select("owner").union(pairs.select("context"))
    )
    if contexts is None:
        return _score_by_join(
            pairs, build_style_profiles_by_join(rental_counts, vectors), vectors
        )
    return _score_dense(
        pairs,
        _build_style_profiles_dense(rental_counts, vectors, contexts).toArrow(),
        vectors,
    )


def _score_by_join(
    pairs: DataFrame, tastes: DataFrame, vectors: DataFrame
) -> DataFrame:
    def dot(left: str, right: str) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x.cast("double") * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    tastes = tastes.select(F.col("owner").alias("context"), "taste")
    tastes = tastes.withColumn("_taste_length", F.sqrt(dot("taste", "taste")))
    vectors = vectors.withColumn("_length", F.sqrt(dot("embedding", "embedding")))
    cosine = F.coalesce(
        F.try_divide(
            dot("taste", "embedding"), F.col("_taste_length") * F.col("_length")
        ),
        F.lit(0.0),
    )
    joined = join_lookup(pairs, vectors, ["product_code"], spread_by="context")
    joined = join_lookup(joined, tastes, ["context"], spread_by="product_code")
    return joined.select(*pairs.columns, cosine.alias("style_score"))


def _score_dense(pairs: DataFrame, tastes: pa.Table, vectors: DataFrame) -> DataFrame:
    if not len(tastes):
        return pairs.withColumn("style_score", F.lit(0.0))
    owners = tastes["owner"].combine_chunks()
    profile_matrix = kernel.unit(kernel.to_matrix(tastes["taste"]))
    score_batch = partial(kernel.listed_cosines, owners=owners, tastes=profile_matrix)

    @F.arrow_udf("array<double>")
    def cosine_udf(embeddings: pa.Array, contexts: pa.Array) -> pa.Array:
        return score_batch(embeddings, contexts)

    return (
        pairs.groupBy("product_code")
        .agg(
            F.collect_list(F.struct(*pairs.drop("product_code").columns)).alias("pair")
        )
        .join(vectors, "product_code", "left")
        .withColumn("style_score", cosine_udf("embedding", "pair.context"))
        .select("product_code", F.inline(F.arrays_zip("pair", "style_score")))
        .select("product_code", "pair.*", "style_score")
        .select(*pairs.columns, "style_score")
    )


class ContextStyleProfiles:
    """Style profiles for every context in the rentals or the holdout, including contexts with no rental history.

    ``basis`` records the source of a profile: the ``context`` itself, falling back to its body ``group``, then ``none``.
    Each row of ``rentals`` counts as ``row_weight`` rentals.
    """

    def __init__(
        self,
        rentals: DataFrame,
        holdout: DataFrame,
        vectors: DataFrame,
        row_weight: Column | int = 1,
    ):
        counts = checkpoint(
            rentals.groupBy("body_group", *PAIR_KEYS).agg(
                F.sum(F.lit(row_weight)).alias("n")
            )
        )
        self._vectors = vectors
        self._rented = counts.select("product_code").distinct()

        # Body group profiles are keyed by the group number alone, which cannot collide with a context key.
        group_key = F.col("body_group").cast("string")
        owner_cols = F.explode(
            F.create_map(F.lit("context"), "context", F.lit("group"), group_key)
        ).alias("basis", "owner")
        owner_counts = counts.select(owner_cols, "product_code", "n").dropna()
        contexts = counts.select("body_group", "context").union(
            holdout.select("body_group", "context")
        )
        candidates = contexts.dropna().distinct().select("context", owner_cols)
        # Null for owners without a profile, so max_by skips them. A context profile takes priority over a group profile.
        priority = F.when(F.col("taste").isNotNull(), F.col("basis") == "context")
        self._styles = checkpoint(
            join_lookup(
                candidates,
                build_style_profiles(owner_counts, vectors),
                ["owner"],
                spread_by="context",
            )
            .groupBy("context")
            .agg(F.max_by(F.struct("basis", "n", "taste"), priority).alias("chosen"))
            .select("context", "chosen.*")
            .fillna({"basis": "none", "n": 0})
        )

    def vectors(self, dimensions: int = DIMENSIONS) -> DataFrame:
        """Return ``basis``, ``n_rentals`` and ``style_vector`` per context, with zeros for contexts without a profile."""
        profile = F.coalesce("taste", F.array_repeat(F.lit(0.0), dimensions))
        return self._styles.select(
            "context",
            "basis",
            F.col("n").alias("n_rentals"),
            profile.alias("style_vector"),
        )

    def with_scores(self, pairs: DataFrame) -> DataFrame:
        """Add ``style_score`` to distinct context-product pairs, using 0 if the profile or embedding is missing."""
        profiles = self._styles.filter(F.col("taste").isNotNull()).select(
            F.col("context").alias("owner"), "taste"
        )
        if _collect_owners_if_small(self._styles.select("context")) is None:
            return _score_by_join(pairs, profiles, self._vectors)
        return _score_dense(pairs, profiles.toArrow(), self._vectors)

    def score_rented(self, dimensions: int = DIMENSIONS) -> DataFrame:
        """Compute ``style_score`` for every context against every rented product that has an embedding."""
        profiles = self.vectors(dimensions).select(
            F.col("context").alias("owner"), F.col("style_vector").alias("taste")
        )
        rented_vectors = self._vectors.join(self._rented, "product_code", "semi")
        return all_cosines(profiles, rented_vectors).withColumnRenamed(
            "owner", "context"
        )

    def recommend(self, k: int) -> DataFrame:
        """Return the ``k`` most similar products, including never-rented ones, for each context with a profile."""
        profiles = self._styles.filter(F.col("taste").isNotNull())
        return (
            closest_products(
                profiles.select(F.col("context").alias("owner"), "taste"),
                self._vectors,
                k,
            )
            .withColumnRenamed("owner", "context")
            .join(profiles.select("context", "basis"), "context")
            .join(
                self._rented.withColumn("never_rented", F.lit(False)),
                "product_code",
                "left",
            )
            .fillna(True, ["never_rented"])
            .select(
                "context",
                "rank",
                "product_code",
                "style_score",
                "basis",
                "never_rented",
            )
        )
