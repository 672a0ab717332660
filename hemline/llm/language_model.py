"""Document scoring with a stupid-backoff language model (Brants et al., 2007), using joins against count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm.blocks import TextBlocks
from hemline.llm.documents import text_or_empty
from hemline.llm.kernels.ngrams import NgramCounter, plain_words

_COPY_BATCH_SIZE = 1 << 16


def score_documents(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity`` (lower is more typical).

    A word's score is the count of the longest known n-gram ending in it, up to ``order`` words, divided by the count
    of that n-gram's context. Each dropped context word is one backoff and multiplies the score by ``backoff``. An
    out-of-vocabulary word backs off once more, to 1 / (words + 1). Words are lowercased runs of letters, marks and
    digits.

    Counts come from all texts in ``reference``. Without a reference they come from all *other* documents
    (leave-one-out), because a document included in its own model would never back off.

    1. Hash documents into blocks and explode each block into its distinct n-grams with their counts.
    2. Hash-partition the n-grams and sum them into the count table. This uses a tree aggregation with a fixed maximum
       fan-in per task for each n-gram. No n-gram is capped, and nothing is broadcast.
    3. Join the exploded n-grams with the count table, partition by partition.
    4. Shuffle the counts back to their blocks and sum the scores per document.

    N-grams of every order are compared by 64-bit hash. Null and empty texts have no words, a score of 0 and a null
    perplexity. Rows with the same id and text, including nulls, count as one document, and every duplicate is returned
    with its score. Other columns are ignored, and empty input returns no rows. Each task must fit one block, or its
    longest text, in memory.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be positive, and the backoff above 0 and at most 1"
        )
    key = F.col(id_column)
    text = text_or_empty(text_column)

    def select_texts(df: DataFrame, is_scored: bool) -> DataFrame:
        digest = F.xxhash64(key, text).alias("digest")
        return df.select(
            key.alias("id"),
            digest,
            F.lit(is_scored).alias("scored"),
            text.alias("text"),
        )

    texts = select_texts(docs, True)
    if reference is not None:
        texts = texts.unionByName(
            select_texts(reference, False).drop("id"), allowMissingColumns=True
        )
    ngrams = NgramCounter(order, backoff, leave_out=reference is None)
    id_type = texts.schema["id"].dataType.simpleString()
    scores = TextBlocks(texts, plain_words).with_totals(
        ngrams.explode,
        ngrams.score,
        f"id {id_type}, copies long, n_words long, n_backoffs long, log10_score double",
    )
    perplexity = F.pow(F.lit(10.0), -F.try_divide("log10_score", "n_words"))
    return _explode_copies(
        scores.withColumn("perplexity", perplexity)
    ).withColumnRenamed("id", id_column)


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Exploding in two steps bounds the array size for heavily duplicated rows."""
    batches = df.withColumn(
        "left", F.explode(F.sequence("copies", F.lit(1), F.lit(-_COPY_BATCH_SIZE)))
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("left", F.lit(_COPY_BATCH_SIZE)))
    )
    return batches.withColumn("copy", copy_index).drop("copies", "left", "copy")
