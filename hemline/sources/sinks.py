"""Writers for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

from hemline.errors import UnsafeLocationError
from hemline.scaling.scratch import checkpoint
from hemline.sources import files
from hemline.sources.csv_files import WRITE_OPTIONS, is_csv_path, read_written_csv

_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._")


def create_overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything other than previous Spark output."""
    allowed_prefixes = (
        (*_SPARK_OUTPUT_PREFIXES, f"{partition_by}=")
        if partition_by
        else _SPARK_OUTPUT_PREFIXES
    )
    unexpected = [
        name
        for name in files.list_names(df.sparkSession, path)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise UnsafeLocationError(
            f"{path} is not an earlier output: it holds {unexpected[0]}"
        )
    writer = df.write.mode("overwrite")
    return (
        writer.partitionBy(partition_by).option("partitionOverwriteMode", "static")
        if partition_by
        else writer
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of UTF-8 CSV files with headers. Nulls become empty fields; empty strings are quoted."""
    create_overwrite_writer(df, path).options(**WRITE_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write CSV if the path ends in ``.csv``, otherwise Parquet."""
    if is_csv_path(path):
        write_csv(df, path)
    else:
        create_overwrite_writer(df, path).parquet(path)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write with :func:`write_table` and return a DataFrame that reads the written files."""
    write_table(df, path)
    if is_csv_path(path):
        return read_written_csv(df.sparkSession, path, df.schema, keep_empty=True)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_materialize(df: DataFrame, path: str) -> DataFrame:
    """Write like :func:`write_table` and return a DataFrame that is reusable without recomputation or CSV parsing."""
    if not is_csv_path(path):
        return write_and_read_back(df, path)
    df = checkpoint(df)
    write_csv(df, path)
    return df
