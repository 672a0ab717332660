"""Encoding style texts as vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.text import words

DIMENSIONS = 384

# Takes a DataFrame with a ``style_text`` column and returns it with an ``embedding`` column added.
TextEncoder = Callable[[DataFrame], DataFrame]


def hashed_words(texts: DataFrame) -> DataFrame:
    """Encode texts as L2-normalized, hashed binary TF-IDF vectors. This is the default encoder.

    It needs no model file and no shuffle. It captures word overlap but not semantic similarity; for that, pass
    a sentence embedding model to :func:`make_batch_encoder`.
    """
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="_present", numFeatures=DIMENSIONS, binary=True
    )
    hashed = hashing_tf.transform(texts.withColumn("_words", words("style_text")))
    idf_weights = np.ones(DIMENSIONS)
    if not texts.isEmpty():
        idf_weights += IDF(inputCol="_present").fit(hashed).idf.toArray()
    idf_scaler = ElementwiseProduct(
        inputCol="_present",
        outputCol="_weighted",
        scalingVec=Vectors.dense(idf_weights),
    )
    encoded = Normalizer(inputCol="_weighted", outputCol="_unit").transform(
        idf_scaler.transform(hashed)
    )
    return encoded.select(
        *texts.columns, vector_to_array(F.col("_unit"), "float32").alias("embedding")
    )


def make_batch_encoder(
    load_model: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]],
) -> TextEncoder:
    """Wrap an external model as an encoder. ``load_model`` runs once per task; its result maps texts to vectors."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            yield pd.Series(list(np.asarray(model(texts.tolist()), np.float32)))

    return lambda texts: texts.withColumn(
        "embedding", F.pandas_udf(encode, "array<float>")("style_text")
    )


def embed_products(
    style_texts: DataFrame, encoder: TextEncoder = hashed_words
) -> DataFrame:
    """Return one embedding per product, in the product vector schema that style scoring expects."""
    return encoder(style_texts.select("product_code", "style_text"))
