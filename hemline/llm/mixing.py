"""Temperature mixing: rebalance the sources of a corpus and interleave them into a training stream."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.errors import InvalidInputError
from hemline.functions.draws import draw, random_sort_key
from hemline.llm.documents import count_words, text_or_empty, unwrap_row, wrap_row
from hemline.scaling.joins import join_lookup
from hemline.scaling.ordering import with_running_total
from hemline.scaling.scratch import checkpoint
from hemline.settings import SEED

_BISECTION_STEPS = 50


def source_weights(
    totals: DataFrame,
    target_entropy: float,
    max_epochs: float,
    budget: int | None = None,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` to a DataFrame of positive ``n_tokens`` per source.

    Weights are the token shares raised to an exponent and normalised: 1 preserves the shares and 0 makes them uniform.
    The exponent is the largest at which the entropy of the weights reaches ``target_entropy``, given as a fraction of
    the uniform entropy. If a source would then exceed ``max_epochs``, the smallest exponent within that limit is used.
    ``budget`` is the total token count of the mix and defaults to that of the input. Raises ``InvalidInputError`` if
    the budget is infeasible for every exponent.
    """
    # Collect only the distinct sizes: n tokens allow fewer than sqrt(2n) of them, regardless of the number of sources.
    histogram = totals.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    available = float(sizes @ source_counts)
    budget = available if budget is None else float(budget)
    if budget > max_epochs * available > 0:
        raise InvalidInputError(
            f"{budget:.0f} tokens take more than {max_epochs} epochs of {available:.0f}"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy >= target_entropy * np.log(max(source_counts.sum(), 1))

    def meets_epoch_limit(exponent: float) -> bool:
        return bool((compute_weights(exponent) * budget <= max_epochs * sizes).all())

    exponent = max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(meets_epoch_limit, 1.0, 0.0),
    )
    weight = F.pow("n_tokens", F.lit(exponent)) / float(sizes**exponent @ source_counts)
    return totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": weight * budget}
    )


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    budget: int | None = None,
    *,
    tokens: Column | None = None,
    block_tokens: int = 1 << 15,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Sample documents to fill each source's budget from :func:`source_weights`, returning one row per sample.

    Each source is hashed into blocks of about ``block_tokens``. Every epoch uses a new permutation of the blocks and
    of the documents within each block. Documents are taken in that order while more than half of the next one fits the
    budget, so a source misses its budget by at most half a document, and its documents' sample counts differ by at
    most one. Texts are shuffled once, by block, regardless of source size.

    Adds ``n_tokens``, ``source_weight``, ``epoch`` (zero-based) and ``position``, the fraction of the source's budget
    consumed at the document's midpoint. When sorted by position, any contiguous range has the target weights.

    ``tokens`` is a document's token count and defaults to its word count. Documents with no tokens, such as null and
    empty ones, are dropped. A null source is treated as a separate source. Ids only seed the permutations and may be
    null or duplicated; duplicate rows count as separate documents and are salted across all blocks if they would
    overflow one. Texts are never split, even when larger than a block. The four added columns overwrite existing
    columns of the same name, and empty input returns no rows.
    """
    rows = wrap_row(
        docs,
        source=F.to_json(F.struct(source_column)),
        key=F.xxhash64(id_column, text_column),
        n_tokens=F.greatest(
            (
                count_words(text_or_empty(text_column))
                if tokens is None
                else tokens.cast("long")
            ),
            F.lit(0),
        ),
    )
    sizes = checkpoint(rows.drop("row")).filter("n_tokens > 0")
    totals = checkpoint(
        sizes.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    # Checking for a non-whitespace character is cheaper than recomputing the word count.
    has_tokens = (
        F.col("row")[text_column].rlike(r"\S")
        if tokens is None
        else F.col("n_tokens") > 0
    )
    rows, sizes = _salt_duplicates(rows.filter(has_tokens), sizes, block_tokens)
    sources = source_weights(totals, target_entropy, max_epochs, budget).select(
        "source",
        "weight",
        "budget",
        F.ceil(F.col("budget") / F.col("n_tokens")).cast("int").alias("epochs"),
        F.ceil(F.col("n_tokens") / block_tokens).alias("blocks"),
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, sources, ["source"], "key")
        return joined.withColumn("block", draw(F.col("blocks"), "key", "block", seed))

    block_epochs = (
        assign_blocks(sizes)
        .groupBy("source", "block", "epochs", "budget")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.greatest(F.col("epochs") - 1, F.lit(0)))),
        )
    )
    block_order = [
        "epoch",
        random_sort_key(F.struct("source", "epoch", "block"), "blocks", seed),
        "block",
    ]
    schedule = with_running_total(
        block_epochs, block_order, F.col("n_tokens"), ["source"]
    ).filter("preceding < budget")

    running_window = (
        Window.partitionBy("source", "block", "epoch")
        .orderBy(random_sort_key(F.struct("epoch", "key"), "documents", seed))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = (
        F.col("preceding")
        + F.sum("n_tokens").over(running_window)
        - F.col("n_tokens") / 2
    )
    sampled = (
        assign_blocks(rows)
        .repartition("source", "block")
        .join(
            schedule.select("source", "block", "epoch", "preceding"),
            ["source", "block"],
        )
        .withColumn("position", midpoint / F.col("budget"))
        .filter("position < 1")
    )
    output_columns = {
        "n_tokens": "n_tokens",
        "source_weight": "weight",
        "epoch": "epoch",
        "position": "position",
    }
    return unwrap_row(
        sampled, {name: F.col(column) for name, column in output_columns.items()}
    )


def _salt_duplicates(
    rows: DataFrame, sizes: DataFrame, block_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` and ``sizes`` with a unique salted key for each duplicate of a key that would overflow a block.

    No column distinguishes these duplicates, so they are checkpointed and numbered by their stored position. The
    numbering is range-partitioned so that it does not run in a single task.
    """
    keys = ["source", "key"]
    key_counts = sizes.groupBy(keys).agg(
        F.count("*").alias("copies"), F.sum("n_tokens").alias("n_tokens")
    )
    hot_keys = checkpoint(
        key_counts.filter(
            (F.col("copies") > 1) & (F.col("n_tokens") > block_tokens)
        ).drop("n_tokens")
    )
    if hot_keys.isEmpty():
        return rows, sizes
    flagged_rows, flagged_sizes = (
        join_lookup(
            df.withColumn("task", F.spark_partition_id()),
            hot_keys,
            keys,
            "task",
            counted_in="copies",
        )
        for df in (rows, sizes)
    )
    dupes = checkpoint(flagged_rows.filter("copies IS NOT NULL")).withColumn(
        "place", F.monotonically_increasing_id()
    )
    salted = with_running_total(dupes, ["n_tokens", "place"], 1, keys).withColumn(
        "key", F.xxhash64("key", "preceding")
    )

    def with_salted_keys(flagged: DataFrame, columns: list[str]) -> DataFrame:
        return (
            flagged.filter("copies IS NULL")
            .select(columns)
            .union(salted.select(columns))
        )

    return with_salted_keys(flagged_rows, rows.columns), with_salted_keys(
        flagged_sizes, sizes.columns
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Bisect for the point closest to ``end`` where ``predicate`` is still true, assuming it is true at ``start``."""
    if predicate(end):
        return end
    for _ in range(_BISECTION_STEPS):
        midpoint = (start + end) / 2
        start, end = (midpoint, end) if predicate(midpoint) else (start, midpoint)
    return start
