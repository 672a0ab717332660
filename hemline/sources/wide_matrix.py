"""Read and write the mean-rating model as wide-format CSV matrices, for tools that expect them.

Internally the model is always in long format, with one row per context and product.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.errors import MissingColumnError
from hemline.functions.csv_records import quote, split_record, standard_name, unquote
from hemline.functions.keys import PAIR_KEYS, context_key, standard_code
from hemline.functions.numeric import decimal_number
from hemline.scaling.frames import spread
from hemline.scaling.ordering import with_running_total
from hemline.scaling.scratch import checkpoint
from hemline.sources.csv_files import read_csv, read_csv_records
from hemline.sources.schemas import Field, Schema
from hemline.sources.sinks import create_overwrite_writer

# The spreadsheet limit of 16,384 columns, minus one for the context column.
PRODUCTS_PER_SHEET = 16_383


def write_product_matrix(
    means_df: DataFrame, path: str, products_per_sheet: int = PRODUCTS_PER_SHEET
) -> DataFrame:
    """Write one row per context and one column per product, and return an index of the rows written.

    Products are sorted by code and partitioned into sheets (``sheet=0`` and so on), each a CSV file with its own
    header. This bounds the line length and lets the sheets of a large catalog be written in parallel.
    A context appears only in sheets where it has a rating. Lines are built as strings because a pivot
    would add a column for every product to the query plan.
    """
    means_df = checkpoint(means_df.select(*PAIR_KEYS, "mean_rating"))
    indexed_df = with_running_total(
        means_df.select("product_code").distinct(), ["product_code"]
    )
    sheet = F.floor(F.col("preceding") / products_per_sheet)
    positions_df = checkpoint(
        indexed_df.select(
            "product_code",
            sheet.cast("int").alias("sheet"),
            (F.col("preceding") - sheet * products_per_sheet + 1)
            .cast("int")
            .alias("column"),
            F.least(
                F.col("total") - sheet * products_per_sheet, F.lit(products_per_sheet)
            )
            .cast("int")
            .alias("width"),
        )
    )
    # The header is the row with a null context, and its cells are the product codes.
    cells_df = means_df.join(positions_df, "product_code").withColumn(
        "text", F.col("mean_rating").cast("string")
    )
    headers_df = positions_df.withColumn("text", quote(F.col("product_code")))

    def prepend_delimiters(cell: Column, index: Column) -> Column:
        n_delimiters = cell["column"] - F.coalesce(
            F.get("cells", index - 1)["column"], F.lit(0)
        )
        return F.concat(F.repeat(F.lit(","), n_delimiters), cell["text"])

    line = F.concat(
        F.coalesce(quote(F.col("context")), F.lit("context")),
        F.array_join(F.transform("cells", prepend_delimiters), ""),
        F.repeat(F.lit(","), F.col("width") - F.element_at("cells", -1)["column"]),
    )
    lines_df = checkpoint(
        cells_df.unionByName(headers_df, allowMissingColumns=True)
        .groupBy("sheet", "width", "context")
        .agg(F.sort_array(F.collect_list(F.struct("column", "text"))).alias("cells"))
        .select(
            "sheet",
            "context",
            "width",
            F.size("cells").alias("n_filled"),
            line.alias("line"),
        )
    )
    sorted_df = lines_df.repartition("sheet").sortWithinPartitions(
        "sheet", F.asc_nulls_first("context")
    )
    create_overwrite_writer(
        sorted_df.select("sheet", "line"), path, partition_by="sheet"
    ).text(path)
    return lines_df.filter(F.col("context").isNotNull()).select(
        "sheet", "context", F.col("width").alias("n_products"), "n_filled"
    )


def read_product_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a matrix file or directory of sheets into long format. The first column must hold the context."""
    raw_df = spread(read_csv_records(spark, path))
    fields_df = raw_df.select(
        "file_name",
        "line_no",
        split_record(F.col("line_bytes").cast("string")).alias("fields"),
    )
    cells_df = (
        fields_df.withColumn("context", unquote(F.get("fields", 0)))
        .select(
            "file_name",
            "line_no",
            "context",
            F.posexplode("fields").alias("column", "cell"),
        )
        .filter("column > 0 AND cell <> ''")
    )
    join_keys = ["file_name", "column"]
    value = unquote(F.col("cell"))
    headers_df = cells_df.filter("line_no = 1").select(
        *join_keys, standard_code(value).alias("product_code")
    )
    means_df = cells_df.filter("line_no > 1").select(
        *join_keys, "context", decimal_number(value).alias("mean_rating")
    )
    return (
        means_df.join(headers_df, join_keys).select(*PAIR_KEYS, "mean_rating").dropna()
    )


def read_group_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV matrix with one ``c<group>`` column per body group and unpivot it to long format."""
    wide_df = read_csv(spark, path)
    groups = [
        name
        for name in map(standard_name, wide_df.columns)
        if re.fullmatch("c[0-9]+", name)
    ]
    if not groups:
        raise MissingColumnError(
            f"{path} has no column for a body group; it has {wide_df.columns}"
        )
    schema = Schema(
        "matrix",
        (
            Field("product_code"),
            Field("rented_for"),
            *(Field(name, "double") for name in groups),
        ),
    )
    # Every matrix row has an occasion, so treat an empty field as an empty string rather than null.
    occasion = F.coalesce("rented_for", F.lit(""))
    return (
        schema.conform(wide_df)
        .unpivot(["product_code", "rented_for"], groups, "group", "mean_rating")
        .filter(F.col("mean_rating").isNotNull())
        .select(
            context_key(F.substr("group", F.lit(2)), occasion).alias("context"),
            "product_code",
            "mean_rating",
        )
    )
