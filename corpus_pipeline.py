"""From raw documents to a training mix: ``python corpus_pipeline.py INPUT_FOLDER OUTPUT_PATH``.

The input folder contains ``documents``, ``labels`` and ``benchmark``. Each stage takes the session, the previous
stage's output and that folder. All but the last preserve their input columns, including extra ones. Any column may
contain nulls, rows may be duplicated, and empty input produces empty output. No stage truncates long texts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from hemline.llm import mixing, pii, toxicity
from hemline.llm.decontamination import Decontaminator
from hemline.llm.queries import NEAR_DUPLICATES, TOXICITY, read
from hemline.scaling.frames import spread
from hemline.scaling.scratch import create_scratch_paths
from hemline.settings import build_session
from hemline.sources.sinks import write_and_materialize, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the folder's labelled documents and drop documents with toxic content anywhere in the text.

    Null texts are scored as empty strings. Duplicate rows are either all kept or all dropped.
    """
    return toxicity.drop_toxic(
        spread(docs), TOXICITY.fit(spark, sf_dir), TOXICITY.threshold
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Null and blank texts form a single group.

    The fingerprint covers every shingle, regardless of text length.
    """
    return NEAR_DUPLICATES.deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents without words are kept.

    Overlap is measured over the full text, so a short quotation does not disqualify a long document. Duplicate rows
    are either all kept or all dropped.
    """
    return Decontaminator(read(spark, sf_dir, "benchmark")).drop_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars`` for the redacted rows.

    The full text is scanned, regardless of length. No rows are dropped, and null texts stay null.
    """
    return pii.redact_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources and assign a position to each sampled occurrence of a document that contains words.

    Null counts as a source, and long texts are not truncated. Existing ``n_tokens``, ``source_weight``, ``epoch`` and
    ``position`` columns are overwritten.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch folder."""
    docs = read(spark, sf_dir, "documents")
    for (_, stage), path in zip(
        STAGES, create_scratch_paths(spark, *(name for name, _ in STAGES))
    ):
        docs = write_and_materialize(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="where to write the mix")
    options = parser.parse_args()
    write_table(run(build_session(), options.input), options.output)
