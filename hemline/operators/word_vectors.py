"""A text encoder based on word embeddings trained on the catalog.

Words with similar co-occurrence patterns get similar vectors, even if they never appear in the same text. Each word is
represented by its pointwise mutual information (PMI) with the most frequent words, the *anchors*, and its vector is its
row in a low-rank factorisation of the PMI matrix (Levy and Goldberg, 2014). Training uses all texts and words. Only the
anchors' Gram matrix, whose size is configurable, is collected to the driver; the vocabulary stays distributed.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.text import remove_stop_words, words
from hemline.kernels import associations
from hemline.kernels.vectors import to_matrix
from hemline.operators.encoding import DIMENSIONS
from hemline.scaling.frames import create_local_df
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint
from hemline.sources.versions import load_version, save_version

NUM_ANCHORS = 1024
_VECTOR_SCHEMA = "word string, vector array<float>"
# Norm of an embedding's lexical (hashed word) component, relative to its unit-norm semantic component.
_SPELLING_WEIGHT = 0.2
# Total weight per text, split across its words in whole numbers so that sums are exact.
_TEXT_WEIGHT = 1 << 16


@dataclass(frozen=True)
class WordVectors:
    """A text encoder backed by a ``table`` of ``word`` and ``vector``. Rarer words have larger vector norms."""

    table: DataFrame
    dimensions: int = DIMENSIONS
    stop_words: Collection[str] = ()

    @classmethod
    def learn(
        cls,
        texts: DataFrame,
        stop_words: Collection[str] = (),
        dimensions: int = DIMENSIONS,
        anchors: int = NUM_ANCHORS,
    ) -> WordVectors:
        """Train on ``style_text``. Texts are deduplicated by word set and weighted equally regardless of length."""
        spark = texts.sparkSession
        distinct_words = F.sort_array(
            remove_stop_words(F.array_distinct(words("style_text")), stop_words)
        ).alias("words")
        word_sets = checkpoint(texts.select(distinct_words).dropna().distinct())
        word_counts = (
            word_sets.select(F.explode("words").alias("word")).groupBy("word").count()
        )
        if not (
            anchor_words := [
                row.word
                for row in word_counts.orderBy(F.desc("count"), "word").take(anchors)
            ]
        ):
            return cls(
                create_local_df(spark, [], _VECTOR_SCHEMA), dimensions, stop_words
            )

        weight = (
            F.ceil(_TEXT_WEIGHT / F.greatest(F.array_size("words"), F.lit(1)))
            .cast("double")
            .alias("weight")
        )
        cooccurrences = checkpoint(
            CountVectorizerModel.from_vocabulary(anchor_words, "words", "present")
            .transform(word_sets)
            .select(F.explode("words").alias("word"), "present", weight)
            .groupBy("word")
            .agg(
                F.count("*").alias("n_texts"),
                _weighted_vector_sum(F.col("present"), F.col("weight")).alias(
                    "company"
                ),
            )
            .withColumn("own", F.find_in_set("word", F.lit(",".join(anchor_words))) - 1)
            .withColumn(
                "company",
                F.transform(
                    "company", lambda n, i: F.when(i == F.col("own"), 0.0).otherwise(n)
                ),
            )
        )
        anchor_totals = np.array(
            cooccurrences.agg(
                _weighted_vector_sum(array_to_vector(F.col("company")))
            ).first()[0]
        )
        anchor_probs = anchor_totals / max(anchor_totals.sum(), 1)
        gram = (
            cooccurrences.mapInArrow(
                partial(associations.gram_rows, shares=anchor_probs),
                "anchor long, products array<double>",
            )
            .groupBy("anchor")
            .agg(
                _weighted_vector_sum(array_to_vector(F.col("products"))).alias(
                    "products"
                )
            )
            .toArrow()
        )
        if not len(gram):
            return cls(
                create_local_df(spark, [], _VECTOR_SCHEMA), dimensions, stop_words
            )

        axes = associations.principal_axes(
            to_matrix(gram.sort_by("anchor")["products"]), dimensions
        )
        project_udf = F.arrow_udf(
            lambda rows, weights: associations.project(
                rows, weights, anchor_probs, axes
            ),
            "array<float>",
        )
        idf = F.ln((1 + word_sets.count()) / (1 + F.col("n_texts"))) + 1
        return cls(
            cooccurrences.select("word", project_udf("company", idf).alias("vector")),
            dimensions,
            stop_words,
        )

    def save(self, folder: str) -> str:
        """Save a new version in ``folder`` and return its path."""
        metadata = {
            "dimensions": self.dimensions,
            "stop_words": sorted(self.stop_words),
        }
        return save_version(
            self.table.sparkSession,
            folder,
            "encoder",
            self.table.write.parquet,
            **metadata,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WordVectors:
        path, metadata = load_version(spark, folder, "encoder")
        return cls(spark.read.schema(_VECTOR_SCHEMA).parquet(path), **metadata)

    def vocabulary_of(self, texts: DataFrame) -> DataFrame:
        """Return each ``word`` in ``style_text``, excluding stop words, with ``n_texts`` and whether it is ``known``."""
        tokens = texts.select(
            F.explode(
                remove_stop_words(
                    F.array_distinct(words("style_text")), self.stop_words
                )
            ).alias("word")
        )
        word_counts = tokens.groupBy("word").agg(F.count("*").alias("n_texts"))
        return word_counts.join(
            self.table.select("word", F.lit(True).alias("known")), "word", "left"
        ).fillna(False)

    def __call__(self, texts: DataFrame) -> DataFrame:
        """Add an ``embedding`` for each ``style_text``: the L2-normalised sum of its word vectors.

        A small hashed bag-of-words component is mixed in, so a text with only out-of-vocabulary words is still similar
        to texts that share them. Null texts and texts without words get a zero vector. Texts are encoded independently.
        """
        word_set = F.sort_array(
            F.array_distinct(words(F.coalesce("style_text", F.lit(""))))
        )
        keyed_texts = texts.withColumn("_words", word_set).withColumn(
            "_digest", F.sha2(F.array_join("_words", " "), 256)
        )
        postings = (
            keyed_texts.select("_digest", "_words")
            .distinct()
            .select("_digest", F.explode("_words").alias("word"))
        )
        vector_sums = (
            join_lookup(postings, self.table, ["word"], spread_by="_digest")
            .filter(F.col("vector").isNotNull())
            .groupBy("_digest")
            .agg(
                _weighted_vector_sum(array_to_vector(F.col("vector"))).alias("_meaning")
            )
        )
        hashing_tf = HashingTF(
            inputCol="_words",
            outputCol="_spelling",
            numFeatures=self.dimensions,
            binary=True,
        )
        semantic_vector = _unit(
            F.coalesce("_meaning", F.array_repeat(F.lit(0.0), self.dimensions))
        )
        combined = F.zip_with(
            semantic_vector,
            _unit(vector_to_array(F.col("_spelling"))),
            lambda x, y: x + _SPELLING_WEIGHT * y,
        )
        joined = hashing_tf.transform(
            join_lookup(
                keyed_texts,
                vector_sums,
                ["_digest"],
                spread_by=F.struct(*texts.columns),
            )
        )
        return joined.select(
            *texts.columns, _unit(combined).cast("array<float>").alias("embedding")
        )


def _weighted_vector_sum(vectors: Column, weights: Column | None = None) -> Column:
    return vector_to_array(Summarizer.sum(vectors, weights))


def _unit(vector: Column) -> Column:
    """L2-normalise a vector, leaving zero vectors unchanged.

    The single-element array binds the vector to a lambda variable, so that it is evaluated only once.
    """

    def normalise(values: Column) -> Column:
        def divide_by_norm(squared_norm: Column) -> Column:
            return F.when(
                squared_norm > 0,
                F.transform(values, lambda x: x / F.sqrt(squared_norm)),
            ).otherwise(values)

        return F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm
        )

    return F.transform(F.array(vector), normalise)[0]
