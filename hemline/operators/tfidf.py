"""TF-IDF over unigrams and bigrams, without feature hashing.

Spark ML's ``HashingTF`` has hash collisions, its ``CountVectorizer`` collects the vocabulary to the driver, and its IDF
lacks the ``+ 1`` that keeps common terms from being zeroed out. Here the vocabulary is a DataFrame of any size.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.text import append_bigrams, remove_stop_words, words
from hemline.scaling.frames import collect_with_limit, create_local_df
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint

# Terms that appear in more than this fraction of documents are too common to be informative.
MAX_DOCUMENT_FREQUENCY = 0.98
_MAX_STOP_WORDS = 100_000


def collect_stop_words(stop_words: DataFrame, list_name: str) -> list[str]:
    words_df = stop_words.filter(F.col("list_name") == list_name).select("word")
    return sorted(
        {
            row.word
            for row in collect_with_limit(
                words_df, f"words in list '{list_name}'", _MAX_STOP_WORDS
            )
        }
    )


@dataclass(frozen=True)
class Corpus:
    """Tokenised documents, one per row, with their ``keys``, distinct ``terms`` and term ``counts``."""

    documents: DataFrame
    keys: list[str]
    size: int

    @classmethod
    def of(cls, texts: DataFrame, stop_words: Collection[str]) -> Corpus:
        """Build a corpus by tokenising the ``text`` column. The remaining columns form the document key.

        Terms are counted within each row by run-length encoding the sorted terms, which avoids shuffling them.
        """
        keys = [name for name in texts.columns if name != "text"]
        run_ends = F.transform(
            "_sorted",
            lambda term, i: F.when(~term.eqNullSafe(F.get("_sorted", i + 1)), i + 1),
        )
        run_lengths = F.transform(
            "_ends", lambda end, i: end - F.coalesce(F.get("_ends", i - 1), F.lit(0))
        )
        documents = checkpoint(
            texts.withColumn("_words", remove_stop_words(words("text"), stop_words))
            .withColumn("_sorted", F.sort_array(append_bigrams("_words")))
            .withColumn("_ends", F.array_compact(run_ends))
            .select(
                *keys,
                F.array_distinct("_sorted").alias("terms"),
                run_lengths.alias("counts"),
            )
        )
        return cls(documents, keys, documents.count())

    def vocabulary(self, *extra_aggs: Column) -> DataFrame:
        """Return each term with ``doc_freq``, ``idf``, ``kept`` and any extra aggregates over its postings."""
        postings = self._postings().filter(F.col("term").isNotNull())
        return self._with_idf(
            postings.groupBy("term").agg(F.count("*").alias("doc_freq"), *extra_aggs)
        )

    def weigh(self, vocabulary: DataFrame) -> DataFrame:
        """Return one row per document and term, with the vocabulary columns and the unnormalised TF-IDF ``weight``.

        The weight is null where ``kept`` is false, and a document without terms yields one row of nulls.
        Terms that occur in only one document make up most of a vocabulary, so they are excluded from the join.
        """
        shared_terms = vocabulary.filter(F.col("doc_freq") > 1).drop("idf", "kept")
        # This sentinel row never matches. It is a skew hint: any number of documents may have a null term.
        null_term_hint = create_local_df(
            shared_terms.sparkSession,
            [(None, self.size)],
            "term string, doc_freq bigint",
        )
        shared_terms = shared_terms.unionByName(
            null_term_hint, allowMissingColumns=True
        )
        postings = join_lookup(
            self._postings(), shared_terms, ["term"], F.struct(*self.keys), "doc_freq"
        ).fillna(1, ["doc_freq"])
        return self._with_idf(postings).withColumn(
            "weight", F.when(F.col("kept"), F.expr("term_count * idf"))
        )

    def unit_weights(self) -> DataFrame:
        """Return one row per document and retained term, with weights L2-normalised per document."""
        weight = F.col("weight")
        l2_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*self.keys)))
        return (
            self.weigh(self.vocabulary())
            .filter(weight.isNotNull())
            .select(
                *self.keys, "term", "term_count", (weight / l2_norm).alias("weight")
            )
        )

    def _postings(self) -> DataFrame:
        term_cols = F.inline_outer(F.arrays_zip("terms", "counts")).alias(
            "term", "term_count"
        )
        return self.documents.select(*self.keys, term_cols).withColumn(
            "term_count", F.col("term_count").cast("bigint")
        )

    def _with_idf(self, terms: DataFrame) -> DataFrame:
        doc_freq = F.col("doc_freq")
        return terms.withColumns(
            {
                "idf": F.ln((1 + self.size) / (1 + doc_freq)) + 1,
                "kept": doc_freq <= MAX_DOCUMENT_FREQUENCY * self.size,
            }
        )
