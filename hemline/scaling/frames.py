"""Helpers for sizing and partitioning DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hemline import settings
from hemline.errors import InvalidInputError
from hemline.functions.numeric import total


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted model parameters, that can be read without a Python worker."""
    schema = DataType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_with_limit(df: DataFrame, description: str, limit: int) -> list[Row]:
    """Collect a small, manually maintained table to the driver, raising an error if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise InvalidInputError(f"expected at most {limit} {description}")
    return rows


def aggregate_to_rows(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Compute several structs of aggregates in one pass, and return each as a row, even for empty input."""
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A scan that already has enough partitions is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )


def repartition_for_fanout(df: DataFrame, key: str, n_output_rows: int) -> DataFrame:
    """Repartition by ``key`` ahead of a step that expands ``df`` to ``n_output_rows`` rows.

    Spark sizes tasks by input bytes, which underestimates the work when each input row produces many output rows.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    return df.repartition(
        parallelism
        * max(1, math.ceil(n_output_rows / settings.TASK_ROWS.of(spark) / parallelism)),
        key,
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of ``df`` in bytes, measured from the data rather than from plan estimates."""
    size_exprs = [
        size for field in df.schema if (size := _variable_width_size(field)) is not None
    ]
    row_count, *column_sizes = df.agg(F.count("*"), *map(total, size_exprs)).first()
    return 8 * (1 + len(df.columns)) * row_count + sum(column_sizes)


def _variable_width_size(field: StructField) -> Column | None:
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(field.name)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.array_size(field.name) * (
            4 if isinstance(data_type.elementType, FloatType) else 8
        )
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return 2 * F.octet_length(F.to_json(field.name))
    return None
