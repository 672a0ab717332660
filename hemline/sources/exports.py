"""Parse CSV files with per-file headers, stored as a table of ``file_name``, ``line_no`` and line text.

Each header is parsed into a column mapping that gives the position of every declared column. The mappings are
joined to the data lines, so one query plan handles any number of files, and a large file is parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.csv_records import header_names, split_record, unquote
from hemline.functions.numeric import total
from hemline.scaling.frames import spread
from hemline.scaling.joins import join_lookup
from hemline.sources.csv_files import LATIN1
from hemline.sources.schemas import CATALOG_EXPORT, Field, Schema


def _is_header() -> Column:
    return F.col("line_no") == 1


def _resolve_column_name(field: Field) -> Column:
    """Return the field's first name or alias that appears in the header's ``names`` array."""
    return F.coalesce(
        *(F.when(F.array_contains("names", name), name) for name in field.names)
    )


def _missing_columns(schema: Schema) -> Column:
    required = sorted(
        (field for field in schema.fields if field.required),
        key=lambda field: field.name,
    )
    return F.concat_ws(
        ",",
        *(
            F.when(_resolve_column_name(field).isNull(), field.name)
            for field in required
        ),
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(_is_header()).select(
        "file_name", header_names("line_text").alias("names")
    )


def load_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse data lines into the declared columns, skipping rejected files and lines with no or too many fields."""

    def locate_field(field: Field) -> Column:
        position = (F.array_position("names", _resolve_column_name(field)) - 1).cast(
            "int"
        )
        return F.struct(
            position.alias("position"), _resolve_column_name(field).alias("found_as")
        ).alias(field.name)

    def parse_field(field: Field) -> Column:
        candidates = (
            F.when(
                F.col(field.name)["found_as"] == name,
                schema.read_value(field, name, F.col(f"_{field.name}")),
            )
            for name in field.names
        )
        return F.coalesce(*candidates).alias(field.name)

    mappings_df = (
        _parse_headers(lines_df)
        .filter(_missing_columns(schema) == "")
        .select(
            "file_name",
            F.size("names").alias("width"),
            *map(locate_field, schema.fields),
        )
    )
    data_df = spread(lines_df.filter(~_is_header() & (F.col("line_text") != "")))
    return (
        join_lookup(data_df, mappings_df, ["file_name"], spread_by="line_no")
        .withColumn("fields", split_record("line_text"))
        .filter(F.size("fields") <= F.col("width"))
        .withColumns(
            {
                f"_{f.name}": unquote(F.get("fields", F.col(f.name)["position"]))
                for f in schema.fields
            }
        )
        .select("file_name", "line_no", *map(parse_field, schema.fields))
    )


def validate_file_headers(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per file with its header ``width``, ``missing_columns`` and ``accepted`` flag."""
    return (
        lines_df.select("file_name")
        .distinct()
        .join(_parse_headers(lines_df), "file_name", "left")
        .select(
            "file_name",
            F.coalesce(F.array_size("names"), F.lit(0)).alias("width"),
            _missing_columns(schema).alias("missing_columns"),
        )
        .withColumn("accepted", F.col("missing_columns") == "")
    )


def audit_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Count the lines that :func:`load_lines` loads, pads or skips in each file."""
    n_fields = F.col("n_fields")
    width = F.col("width")
    grouped = lines_df.filter(~_is_header()).groupBy(
        "file_name", F.size(split_record("line_text")).alias("n_fields")
    )
    conditions = {
        "n_lines": F.lit(True),
        "n_empty": n_fields == 0,
        "n_too_long": n_fields > width,
        "n_short": n_fields.between(1, width - 1),
        "n_loaded": n_fields.between(1, width) & F.col("accepted"),
    }
    return (
        validate_file_headers(lines_df, schema)
        .join(grouped.count(), "file_name", "left")
        .groupBy("file_name", "accepted", "missing_columns")
        .agg(
            *(
                total(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def decode_latin1_lines(catalog_lines_df: DataFrame) -> DataFrame:
    return catalog_lines_df.withColumn("line_text", F.decode("line_bytes", LATIN1))


def get_first_product_names(catalog_lines_df: DataFrame) -> DataFrame:
    """Return the first name and the line count for each product in Latin-1 catalog files."""
    return (
        load_lines(decode_latin1_lines(catalog_lines_df), CATALOG_EXPORT)
        .filter(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(
            F.min_by("prod_name", F.struct("file_name", "line_no")).alias("prod_name"),
            F.count("*").alias("n_lines"),
        )
    )
