"""Locate and read a job's input tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.errors import MissingSourceError
from hemline.sources import files, schemas
from hemline.sources.csv_files import is_csv_path, read_csv_groups, read_csv_records
from hemline.sources.schemas import Schema

log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession, path: str, schema: Schema, encoding: str = "UTF-8"
) -> DataFrame:
    """Read a Parquet or CSV file or directory and conform it to ``schema``.

    Each CSV file is parsed using its own header. For raw line tables, CSV files are only split into records.
    """
    if not files.exists(spark, path):
        raise MissingSourceError(f"{schema.name} not found at {path}")
    if not (is_csv_path(path) or files.list_names(spark, path, "*.{csv,csv.*}")):
        return schema.conform(spark.read.parquet(path))
    if schema.name in (schemas.REVIEW_LINES.name, schemas.CATALOG_LINES.name):
        return schema.conform(read_csv_records(spark, path))
    return schema.conform(
        *read_csv_groups(
            spark, path, encoding, schema.keeps_empty, schema.keeps_skipped
        )
    )


def _table(schema: Schema) -> cached_property:
    return cached_property(lambda tables: tables.read(schema))


class Tables:
    """A job's input tables, accessed by name.

    Each table is resolved in ``folder`` as ``<name>.parquet``, ``<name>.csv`` or ``<name>``, unless a keyword
    argument with its name supplies another path or a DataFrame. Tables are conformed to their declared schema,
    with normalized product codes and, for rentals, a ``context`` column. ``encodings`` gives the encoding of
    each non-UTF-8 CSV table. With ``keep_empty``, a quoted empty CSV field is an empty string instead of null.
    """

    articles = _table(schemas.ARTICLES)
    occasions = _table(schemas.OCCASIONS)
    stop_words = _table(schemas.STOP_WORDS)
    product_vectors = _table(schemas.PRODUCT_VECTORS)
    rental_reviews = _table(schemas.RENTAL_REVIEWS)
    shop_reviews = _table(schemas.SHOP_REVIEWS)
    rating_patches = _table(schemas.RATING_PATCHES)
    rentals = _table(schemas.RENTALS)
    holdout_rentals = _table(schemas.HOLDOUT_RENTALS)
    review_lines = _table(schemas.REVIEW_LINES)
    catalog_lines = _table(schemas.CATALOG_LINES)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        encodings: Mapping[str, str] | None = None,
        keep_empty: bool = False,
        **sources: str | DataFrame,
    ):
        self.spark = spark
        self._folder = folder
        self._encodings = encodings or {}
        self._keep_empty = keep_empty
        self._sources = sources

    def using(self, **sources: str | DataFrame) -> Tables:
        """Return a copy with the given sources added or overridden."""
        return Tables(
            self.spark,
            self._folder,
            self._encodings,
            self._keep_empty,
            **{**self._sources, **sources},
        )

    def path(self, schema: Schema) -> str:
        """Resolve the path to the table's files."""
        if schema.name in self._sources:
            candidates = [str(self._sources[schema.name])]
        elif self._folder:
            candidates = [
                files.join(self._folder, schema.name + suffix)
                for suffix in (".parquet", ".csv", "")
            ]
        else:
            raise MissingSourceError(f"no source is given for {schema.name}")
        for candidate in candidates:
            if files.exists(self.spark, candidate):
                return candidate
        raise MissingSourceError(
            f"{schema.name} not found at {' or '.join(candidates)}"
        )

    def read(self, schema: Schema) -> DataFrame:
        source = self._sources.get(schema.name)
        if isinstance(source, DataFrame):
            return schema.conform(source)
        schema = replace(schema, keeps_empty=schema.keeps_empty or self._keep_empty)
        return read_table(
            self.spark,
            self.path(schema),
            schema,
            self._encodings.get(schema.name, "UTF-8"),
        )

    def read_if_present(self, schema: Schema) -> DataFrame | None:
        try:
            return self.read(schema)
        except MissingSourceError:
            return None

    def read_stored(self, schema: Schema) -> DataFrame | None:
        """Read an upstream job's output only if explicitly configured, since one found in ``folder`` may be stale."""
        if schema.name not in self._sources:
            return None
        log.info("using the stored %s: %s", schema.name, self._sources[schema.name])
        return self.read(schema)

    def stream(self, schema: Schema, files_per_batch: int = 1000) -> DataFrame:
        """Read the table's existing and new Parquet files as a stream conformed to ``schema``.

        Column names and types are resolved from the existing files, as in a batch read. New files must use the same
        column names, or the declared names if there are no files yet.
        """
        path, read_schema = self.path(schema), schema.ddl
        if files.list_names(self.spark, path, "[!_.]*"):
            existing_df = self.spark.read.parquet(path)
            optional = [
                field for field in schema.absent_from(existing_df) if not field.required
            ]
            read_schema = existing_df.select(
                "*", *(F.lit(None).cast(f.type).alias(f.name) for f in optional)
            ).schema
        if not files.is_directory(self.spark, path):
            # The streaming file source accepts only directories and globs, so use a glob matching just this file.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        reader = self.spark.readStream.schema(read_schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return schema.conform(reader.parquet(path))
