"""CSV support for the RFC 4180 dialect, which Spark's defaults do not follow.

A quote opens a quoted field only at the start of the field. Elsewhere in an unquoted field it is a literal, such as the
inch mark in ``5' 6"``. A file's header is its first non-empty line, and its line ending (LF, CRLF or CR) applies to the
whole file. Files of all sizes are split into records by the same rule and go through the same parser.
"""

from __future__ import annotations

import codecs
import csv
import re
import urllib.parse
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemline import settings
from hemline.errors import MissingColumnError, InvalidInputError
from hemline.functions.csv_records import ends_inside_quotes, split_record
from hemline.scaling.ordering import with_running_total
from hemline.scaling.scratch import checkpoint
from hemline.sources import files

LATIN1 = "ISO-8859-1"
# Boolean column that flags lines with too many fields when keep_skipped is set.
SKIPPED_LINE_COLUMN = "skipped_line"
_MAX_OPEN_FILES = 16
_HEADER_BYTES = 4096
_HEADER_FIELD_PATTERN = rb'(?:"(?:[^"]|"")*+"?+)?+[^,\r\n]*+'
_HEADER_PATTERN = re.compile(
    rb"([\r\n]*+)(%b(?:,%b)*+)(\r?\n?)" % (_HEADER_FIELD_PATTERN, _HEADER_FIELD_PATTERN)
)
_MAX_RECORD_BYTES = 256 << 20

_DIALECT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # This defaults to the NUL character, which would cause a NUL next to a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unquoted empty field is always null. A null sentinel made of Unicode noncharacters preserves quoted empty strings.
_KEEP_EMPTY_OPTIONS = {"nullValue": "\ufdd0null\ufdd0"}

WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def is_csv_path(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str, keep_empty: bool = False
) -> DataFrame:
    """Read files written with :data:`WRITE_OPTIONS`, failing on any record that does not match the schema."""
    options = {
        **WRITE_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return (
        spark.read.options(**options, **(_KEEP_EMPTY_OPTIONS if keep_empty else {}))
        .schema(schema)
        .csv(path)
    )


class Header(NamedTuple):
    text: bytes
    line_no: int
    line_end: str


def group_files_by_header(spark: SparkSession, path: str) -> dict[Header, list[str]]:
    """Group the files at ``path`` by header, omitting files without one. Only the start of each file is read."""
    paths = sorted(map(urllib.parse.unquote, spark.read.text(path).inputFiles()))
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for file, header in zip(paths, pool.map(partial(_read_header, spark), paths)):
            if header.text:
                paths_by_header[header].append(file)
    return dict(paths_by_header)


def _read_header(spark: SparkSession, file: str, size: int = _HEADER_BYTES) -> Header:
    prefix = files.read_first_bytes(spark, file, size)
    header_match = _HEADER_PATTERN.match(
        prefix, len(codecs.BOM_UTF8) * prefix.startswith(codecs.BOM_UTF8)
    )
    if header_match.end() == size < _MAX_RECORD_BYTES:
        return _read_header(spark, file, 16 * size)
    line_end = header_match[3] or b"\n"
    return Header(
        header_match[2], header_match[1].count(line_end[-1:]) + 1, line_end.decode()
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Split files into unparsed records with columns ``file_name``, ``line_no`` (1-based) and ``line_bytes``."""
    paths_by_sep = defaultdict(list)
    for header, paths in group_files_by_header(spark, path).items():
        paths_by_sep[header.line_end[-1]] += paths
    return reduce(
        DataFrame.union,
        (
            _read_multiline_records(spark, paths, sep)
            for sep, paths in (paths_by_sep or {"\n": [path]}).items()
        ),
    )


def _read_multiline_records(
    spark: SparkSession, paths: list[str], separator: str
) -> DataFrame:
    """Read records, merging lines spanned by a quoted field. Raise an error on an unterminated quote.

    Files are split like any text input, and each line is evaluated twice: starting outside and inside quotes. If both
    end in the same quote state, the line resets the state. Any other line preserves or toggles it, so the state can be
    derived from running totals. File size only determines whether those are computed by one task or many.
    """
    # Latin-1 maps each byte to one character, so decoding is lossless.
    text = F.decode(F.col("value").cast("binary"), LATIN1)
    opens_quote = ends_inside_quotes(text)
    stays_in_quote = ends_inside_quotes(F.concat(F.lit('"'), text))
    lines_df = spark.read.text(paths, lineSep=separator).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        text.alias("text"),
        opens_quote.cast("int").alias("flips"),
        (opens_quote == stays_in_quote).cast("int").alias("resets"),
    )
    files_df = spark.read.format("binaryFile").load(paths)
    has_large_file = not files_df.filter(
        F.col("length") > settings.WHOLE_FILE_BYTES.of(spark)
    ).isEmpty()
    for weight_col, partition_cols, output_expr in (
        ("resets", ["file_name"], "preceding + resets AS stretch"),
        ("flips", ["file_name", "stretch"], "1 - (preceding + flips) % 2 AS closes"),
        ("closes", ["file_name"], "preceding + 1 AS line_no"),
    ):
        if has_large_file:
            totals_df = with_running_total(
                lines_df, ["place"], F.col(weight_col), partition_cols
            )
        else:
            running_window = (
                Window.partitionBy(partition_cols)
                .orderBy("place")
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            totals_df = lines_df.withColumn(
                "preceding", F.sum(weight_col).over(running_window) - F.col(weight_col)
            )
        lines_df = totals_df.selectExpr(*lines_df.columns, output_expr)

    record = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], separator
    )
    records_df = lines_df.groupBy("file_name", "line_no").agg(
        F.encode(F.regexp_replace(record, r"\r\z", ""), LATIN1).alias("line_bytes"),
        (
            (F.max("closes") == 0) | (F.sum(F.length("text") + 1) > _MAX_RECORD_BYTES)
        ).alias("endless"),
    )
    # For large files, an unterminated or oversized record must be detected before it is materialized.
    records_df = records_df if has_large_file else checkpoint(records_df)
    if (
        unterminated := records_df.filter("endless")
        .agg(F.min(F.struct("file_name", "line_no")))
        .first()[0]
    ):
        raise InvalidInputError(
            f"a quote in record {unterminated.line_no} of {unterminated.file_name} does not close"
        )
    return (checkpoint(records_df) if has_large_file else records_df).drop("endless")


def read_csv_groups(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    keep_empty: bool = False,
    keep_skipped: bool = False,
) -> list[DataFrame]:
    """Read UTF-8 or Latin-1 files as string columns, returning one DataFrame per distinct header.

    Empty fields are null; with ``keep_empty``, only unquoted ones are. Empty lines are ignored, and short lines are
    padded with nulls. Lines with too many fields are skipped, or with ``keep_skipped`` flagged in
    :data:`SKIPPED_LINE_COLUMN`.
    """
    if codecs.lookup(encoding).name not in ("utf-8", "iso8859-1", "ascii"):
        raise InvalidInputError(
            f"CSV files must be in UTF-8 or Latin-1, not in {encoding}"
        )
    options = {
        **_DIALECT_OPTIONS,
        **(_KEEP_EMPTY_OPTIONS if keep_empty else {}),
        "columnNameOfCorruptRecord": "_malformed",
    }
    raw_bytes = F.col("line_bytes")
    is_utf8 = codecs.lookup(encoding).name == "utf-8"
    decoded = (
        F.make_valid_utf8(raw_bytes.cast("string"))
        if is_utf8
        else F.decode(raw_bytes, LATIN1)
    )

    def parse_group(header: Header, paths: list[str]) -> DataFrame:
        records_df = _read_multiline_records(spark, paths, header.line_end[-1])
        (header_names,) = csv.reader([header.text.decode(encoding, "replace")])
        positional_cols = [f"_{i}" for i in range(len(header_names))]
        # Normalize the file's line ending to LF inside quoted fields too.
        text = F.replace(decoded, F.lit(header.line_end), F.lit("\n"))
        fields = F.from_csv(
            text,
            ", ".join(f"{name} string" for name in (*positional_cols, "_malformed")),
            options,
        )
        # No parse mode both pads short lines and skips long ones, so keep both and distinguish them here. A malformed
        # line with a non-null last column is too long; otherwise its fields have to be counted.
        has_extra_fields = F.col(positional_cols[-1]).isNotNull() | (
            F.size(split_record("_malformed")) > len(header_names)
        )
        # Restore file order, because generated row IDs depend on it.
        parsed_df = (
            records_df.filter(
                (F.col("line_no") > header.line_no) & (F.length(raw_bytes) > 0)
            )
            .orderBy("file_name", "line_no")
            .select(F.inline(F.array(fields)))
            .select(
                *positional_cols,
                (F.col("_malformed").isNotNull() & has_extra_fields).alias(
                    SKIPPED_LINE_COLUMN
                ),
            )
        )
        return (
            parsed_df.toDF(*header_names, SKIPPED_LINE_COLUMN)
            if keep_skipped
            else parsed_df.filter(~F.col(SKIPPED_LINE_COLUMN))
            .select(positional_cols)
            .toDF(*header_names)
        )

    if not (paths_by_header := group_files_by_header(spark, path)):
        raise MissingColumnError(f"{path} has no header")
    return [parse_group(header, paths) for header, paths in paths_by_header.items()]


def read_csv(
    spark: SparkSession, path: str, encoding: str = "UTF-8", keep_empty: bool = False
) -> DataFrame:
    """Union the output of :func:`read_csv_groups` into one DataFrame. All files must have the same columns."""
    return reduce(
        DataFrame.unionByName, read_csv_groups(spark, path, encoding, keep_empty)
    )
