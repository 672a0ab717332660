"""Queries that run the corpus operators with production settings over the full tables in an input folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm import (
    language_model,
    mixing,
    periodic,
    pii,
    quality,
    search,
    substrings,
    toxicity,
    urls,
)
from hemline.llm.classifier import TextClassifier
from hemline.llm.collocations import CollocationExtractor
from hemline.llm.decontamination import Decontaminator
from hemline.llm.documents import text_or_empty, split_words
from hemline.llm.jaccard import JaccardJoin
from hemline.llm.simhash import SimHash
from hemline.scaling.frames import create_local_df, spread
from hemline.sources import files

# Production URL rules as (verdict, host, path).
URL_RULES = [
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
]
NEAR_DUPLICATES = SimHash(shingle_words=4, max_distance=4)
_AUDITED_KINDS = ("email", "ip", "card", "phone")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{table}.parquet"))


def _words_digest() -> Column:
    return F.sha2(F.array_join(split_words(text_or_empty("text")), " "), 256)


@dataclass(frozen=True)
class ClassifierConfig:
    """A classifier's training function, decision threshold and the fold held out for evaluation."""

    learn: Callable[[DataFrame, DataFrame], TextClassifier]
    threshold: float
    folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def fit(self, spark: SparkSession, folder: str) -> TextClassifier:
        return self.learn(
            read(spark, folder, "documents"),
            read(spark, folder, "labels").filter(~self.is_held_out()),
        )

    def scores(self, spark: SparkSession, folder: str) -> DataFrame:
        docs = spread(read(spark, folder, "documents").select("doc_id", "text"))
        score = self.fit(spark, folder).score()
        scored = docs.select(
            "doc_id", self.is_held_out().alias("held_out"), score.alias("score")
        )
        return scored.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )


TOXICITY = ClassifierConfig(
    toxicity.fit_toxicity, toxicity.TOXICITY_THRESHOLD, folds=3, held_out_fold=1
)
QUALITY = ClassifierConfig(
    quality.fit_quality, quality.QUALITY_THRESHOLD, folds=5, held_out_fold=0
)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, with vectors quantized to 1/64."""
    vectors = read(spark, sf_dir, "embeddings").select(
        "vec_id", search.quantize_vector("embedding", 64).alias("vector")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def temperature_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus to the same word count so that no source dominates or exceeds four epochs."""
    return mixing.mix_sources(read(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = NEAR_DUPLICATES.groups(read(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rules = create_local_df(spark, URL_RULES, urls.RULE_SCHEMA)
    return urls.classify_urls(
        read(spark, sf_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fold (one of three)."""
    return TOXICITY.scores(spark, sf_dir)


def pii_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, IP, card and phone spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    return pii.find_pii(
        spread(read(spark, sf_dir, "documents").select("doc_id", "text"))
    ).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _AUDITED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_AUDITED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate passages of 35+ words, with a digest of the remaining words."""
    cleaned = substrings.remove_repeats(
        read(spark, sf_dir, "documents").select("doc_id", "text"), min_words=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` fold (one of five)."""
    return QUALITY.scores(spark, sf_dir)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, the items it matches and whether it is contaminated."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    report = Decontaminator(read(spark, sf_dir, "benchmark")).report(docs)
    items_digest = F.sha2(
        F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
    )
    n_items = F.array_size("items").cast("long")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        items_digest.alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's perplexity under a leave-one-out trigram model of the corpus."""
    return language_model.score_documents(read(spark, sf_dir, "documents"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component and edge count, linking at Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin(shingle_words=5, threshold=0.8).groups(
        read(spark, sf_dir, "documents")
    )


def best_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of two to four words with 30+ occurrences."""
    return CollocationExtractor(min_count=30, max_words=4, covered_pct=80).best(
        read(spark, sf_dir, "documents"), k=2000
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the collapsed text."""
    ranked = F.transform(
        "runs",
        lambda run: F.struct(
            -run["length"], run["start"], run["period"], run.alias("run")
        ),
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = periodic.collapse_runs(
        docs.select("doc_id", "text"), min_words=6, min_repeats=4
    )
    return collapsed.withColumn("longest", F.array_min(ranked)["run"]).select(
        "doc_id",
        F.array_size("runs").cast("long").alias("n_runs"),
        *(
            F.col("longest")[name].cast("long").alias(name)
            for name in ("start", "length", "period")
        ),
        F.expr("1000L * longest.length DIV longest.period AS exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        _words_digest().alias("collapsed_sha256"),
    )


def periodic_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's periodic runs of at least four consecutive repeats and six words in total."""
    return summarize_runs(spread(read(spark, sf_dir, "documents")))
