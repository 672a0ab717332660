"""Shared text classifier utilities: bounded sampling of labelled training data, and scoring as a column expression."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.draws import random_sort_key
from hemline.llm.documents import text_or_empty
from hemline.llm.kernels.bags import Bags, stack_bags
from hemline.scaling.scratch import checkpoint
from hemline.settings import SEED

Featurizer = Callable[[pa.Array], Iterator[Bags]]


class Model(Protocol):
    def probabilities(self, bags: Bags) -> np.ndarray: ...


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model that is serialized with each task. Its size is bounded by the size of its training sample."""

    featurize: Featurizer
    model: Model

    def score(self, text_column: str = "text") -> Column:
        """Return the probability of label 1, computed only from the full, untruncated text.

        Null is treated as an empty string. Identical texts get identical scores, so duplicate rows are all scored and
        classified the same way.
        """
        featurize, model = self.featurize, self.model

        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [np.empty(0), *map(model.probabilities, featurize(texts))]
                )
            )

        return F.arrow_udf(probabilities, "double")(text_or_empty(text_column))


@dataclass(frozen=True)
class TrainingSample:
    """Size limits for a classifier's labelled training sample, which is collected to the driver.

    The seeded random sample has at most ``max_rows`` texts and ``max_bytes`` of text. Texts larger than a tenth of
    ``max_bytes`` are excluded, never truncated. Fitting needs about eight times ``max_bytes`` of memory.
    """

    max_rows: int = 20_000
    max_bytes: int = 24 << 20
    seed: int = SEED
    id_column: str = "doc_id"
    text_column: str = "text"

    def draw(
        self, docs: DataFrame, labels: DataFrame, label: str, featurize: Featurizer
    ) -> tuple[Bags, np.ndarray]:
        """Return the sample's terms and labels. The result is independent of row order and partitioning.

        Rows without an id, a text or a label of 0 or 1 are skipped. Texts are deduplicated, and conflicting labels
        for an id or a text resolve to 1.
        """
        id_col = F.col(self.id_column).alias("id")
        text_size = F.octet_length("text")
        texts = docs.select(
            id_col, F.col(self.text_column).cast("string").alias("text")
        )
        sampled_labels = (
            labels.select(id_col, F.col(label).try_cast("double").alias("label"))
            .filter("label IN (0, 1)")
            .groupBy("id")
            .agg(F.max("label").cast("int").alias("label"))
            .join(texts.select("id").distinct(), "id", "left_semi")
            .orderBy(random_sort_key("id", "labelled", self.seed), "id")
            .limit(self.max_rows)
        )
        examples = checkpoint(
            texts.join(F.broadcast(sampled_labels), "id")
            .filter(text_size <= self.max_bytes // 10)
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .withColumn("turn", random_sort_key("text", "examples", self.seed))
            .coalesce(docs.sparkSession.sparkContext.defaultParallelism)
        )
        candidates = (
            examples.select("turn", text_size.alias("size"))
            .orderBy("turn")
            .limit(self.max_rows)
            .toArrow()
        )
        selected_keys = candidates["turn"].to_numpy()[
            np.cumsum(candidates["size"].to_numpy()) <= self.max_bytes
        ]
        if not len(selected_keys):
            return stack_bags([]), np.empty(0, np.int32)

        def extract_terms(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays([bags.to_arrow() for bags in featurize(batch)])

        sample = (
            examples.filter(F.col("turn") <= int(selected_keys[-1]))
            .select(
                "turn",
                "label",
                F.arrow_udf(extract_terms, "array<int>")("text").alias("terms"),
            )
            .toArrow()
        )
        order = np.argsort(sample["turn"].to_numpy())
        rows = [row.values.to_numpy() for row in sample["terms"]]
        return (
            stack_bags([rows[index] for index in order]),
            sample["label"].to_numpy()[order],
        )
