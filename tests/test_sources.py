"""Tests for data sources and sinks. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import itertools
import random
from collections import Counter
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hemline import settings
from hemline.errors import (
    MissingColumnError,
    MissingSourceError,
    UnsafeLocationError,
    InvalidInputError,
)
from hemline.operators.collaborative import pair_means
from hemline.plans.exchange import export_reviews_csv
from hemline.queries import exchange
from hemline.scaling import scratch
from hemline.scaling.frames import create_local_df
from hemline.sources import files, schemas
from hemline.sources.csv_files import group_files_by_header, read_csv, read_csv_records
from hemline.sources.merged_table import MergedTable
from hemline.sources.sinks import write_table
from hemline.sources.tables import Tables, read_table
from hemline.sources.wide_matrix import (
    read_group_matrix,
    read_product_matrix,
    write_product_matrix,
)
from tests import made_up
from tests.compare import assert_tables_equal


def read_with_python(folder, pattern) -> list[list[dict]]:
    def read_records(path):
        with path.open(newline="", encoding="utf-8") as csv_file:
            return list(csv.DictReader(csv_file, strict=True))

    return [read_records(path) for path in sorted(folder.glob(pattern))]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_csv_pads_short_lines_and_skips_long_ones(
    spark, tmp_path, line_end, either_size
):
    lines = [
        "\ufeffa,b.c",
        "1,x",
        "2",
        "3,x,y",
        "4,x,",
        "5,x,,z",
        "",
        '6,"x,\n""y"" \\"',
        ' 07 ,""',
        "8,NA",
    ]
    (tmp_path / "t.csv").write_bytes(line_end.join(lines).encode())
    df = read_csv(spark, str(tmp_path / "t.csv"))
    assert df.columns == ["a", "b.c"]
    assert df.collect() == [
        ("1", "x"),
        ("2", None),
        ("6", 'x,\n"y" \\'),
        (" 07 ", None),
        ("8", "NA"),
    ]
    assert df.count() == df.select("a").distinct().count() == 5


def test_csv_files_may_have_different_column_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text("word,list_name\nthe,catalog\n")
    (tmp_path / "2.csv").write_text("List Name,Word,note\nreview,and,x\n")
    stop_words_df = read_table(spark, str(tmp_path), schemas.STOP_WORDS)
    assert sorted(stop_words_df.collect()) == [("and", "review"), ("the", "catalog")]


@pytest.mark.parametrize(
    ("table", "column"),
    [("review_lines", "line_text"), ("catalog_lines", "line_bytes")],
)
def test_records_are_parsed_across_input_splits(
    spark, rows, tmp_path, configure, table, column
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 64, "spark.sql.files.maxPartitionNum": 8}
    )
    (tmp_path / table).mkdir()
    # Skip headless.csv: a missing first line cannot be represented in a file on disk.
    records = [row for row in rows[table] if row["file_name"] != "headless.csv"]
    for row in records:
        record = row[column] if column == "line_bytes" else row[column].encode()
        with (tmp_path / table / row["file_name"]).open("ab") as file:
            file.write(record + (b"\r\n" if row["file_name"] == "b.csv" else b"\n"))
    actual = Tables(spark, str(tmp_path)).read(made_up.SCHEMAS[table]).collect()

    def strip_bom(line):
        return line.lstrip("\ufeff") if isinstance(line, str) else line

    expected = [
        (row["file_name"], row["line_no"], strip_bom(row[column])) for row in records
    ]
    assert sorted((path.rpartition("/")[2], *rest) for path, *rest in actual) == sorted(
        expected
    )


def test_unescaped_quote_does_not_merge_subsequent_records(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a\n5' 6\"\nb\nc\n")
    assert read_csv_records(spark, str(tmp_path)).count() == 4


def test_reads_latin1_catalog_with_unnormalized_headers_and_no_ids(
    spark, tmp_path, either_size
):
    (tmp_path / "articles.csv").write_bytes(
        b" Product Code ,Prod-Name,Product Type Name\n12,Cr\xeape,Dress\n12,B,\n"
    )
    articles_df = Tables(
        spark, str(tmp_path), {"articles": "ISO-8859-1"}
    ).articles.orderBy("article_id")
    actual = articles_df.select("product_code", "prod_name", "detail_desc").collect()
    assert actual == [("0000000012", "Crêpe", None), ("0000000012", "B", None)]


def test_column_aliases_are_resolved_in_order(spark):
    column_names = "article_id, product_id, quality, height_cm, bra_size, cup_size, size_scaled_0_to_10, rented_for"
    ddl = ", ".join(f"{name} string" for name in column_names.split(", "))
    source_df = create_local_df(
        spark, [("1", " 2", "4.5", "tall", "34", "b", "2.5", "work")], ddl
    )
    row = schemas.TRAIN_SET.conform(source_df).first()
    assert (row.product_code, row.rating, row.height_cm, row.size_scaled) == (
        "0000000002",
        9.0,
        None,
        2.5,
    )


def test_rentals_round_trip_through_pandas_csv(
    spark, tables, odd_dir, tmp_path, either_size
):
    rentals_pdf = pd.read_parquet(f"{odd_dir}/rentals.parquet").query(
        "rented_for != ''"
    )
    rentals_pdf.to_csv(tmp_path / "rentals.csv", index=False, encoding="utf-8-sig")
    assert_tables_equal(
        Tables(spark, str(tmp_path)).rentals,
        tables.rentals.where("rented_for IS DISTINCT FROM ''"),
    )


def test_errors_name_missing_sources_and_columns(spark, tables, tmp_path):
    with pytest.raises(MissingSourceError, match="rentals not found"):
        Tables(spark, str(tmp_path)).read(schemas.RENTALS)
    assert tables.read_stored(schemas.SMOOTHED_SCORES) is None
    with pytest.raises(MissingSourceError, match="mistyped"):
        tables.using(smoothed_scores=str(tmp_path / "mistyped")).read_stored(
            schemas.SMOOTHED_SCORES
        )
    with pytest.raises(
        MissingColumnError, match="rentals lacks rating or quality, fit"
    ):
        schemas.RENTALS.conform(tables.rentals.drop("fit", "rating"))


def test_scan_uses_column_pruning_and_predicate_pushdown(tables, capsys):
    pair_means(tables.rentals).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<product_code:string,body_group:int,rented_for:string,rating:double>"
        in plan
    )
    assert "IsNotNull(rating)" in plan


def test_exported_csv_is_compatible_with_other_readers(spark, tables, rows, tmp_path):
    output_path = tmp_path / "reviews.csv"
    for _ in range(2):
        exported_df = export_reviews_csv(tables, str(output_path)).rows
    records = [
        record for part in read_with_python(output_path, "*.csv") for record in part
    ]
    actual = sorted(
        (int(record["review_id"]), record["review_text"]) for record in records
    )
    assert actual == [
        (row["review_id"], row["review_text"] or "") for row in rows["rental_reviews"]
    ]
    assert_tables_equal(
        read_table(spark, str(output_path), schemas.RENTAL_REVIEWS), exported_df
    )


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(UnsafeLocationError, match="notes.txt"):
            write_table(spark.range(1), str(target))
    assert unrelated_file.read_text() == "keep"


def make_session_stub(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(make_session_stub("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(UnsafeLocationError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_session_stub("yarn", None))


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_merged_table_compacts_parts_and_survives_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    table = MergedTable(spark, str(tmp_path), add_up, max_parts=2)
    for size in (1, 2, 3):
        table.merge(spark.range(size).withColumn("n", F.lit(1)), size=size)
    assert table.read_uncombined().count() == 3

    def failing_write_json(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(files, "write_json", failing_write_json)
    with pytest.raises(InterruptedError):
        table.merge(spark.range(9).withColumn("n", F.lit(1)), size=9)
    assert sorted(table.read().collect()) == [(0, 3), (1, 2), (2, 1)]
    assert table.progress() == {"size": 3}


@pytest.mark.parametrize("products_per_sheet", [7, 1000])
def test_product_matrix_contains_each_mean_exactly_once(
    tables, tmp_path, products_per_sheet
):
    means_df = pair_means(tables.rentals)
    index_rows = write_product_matrix(
        means_df, str(tmp_path), products_per_sheet
    ).collect()
    sheets = read_with_python(tmp_path, "sheet=*/part-*")
    lines = [line for sheet in sheets for line in sheet]
    cells = [
        (line["context"], code, float(cell))
        for line in lines
        for code, cell in list(line.items())[1:]
        if cell
    ]

    expected = sorted(means_df.drop("n_ratings").collect())
    assert (
        sorted(cells)
        == sorted(read_product_matrix(tables.spark, str(tmp_path)).collect())
        == expected
    )
    assert len(sheets) == -(
        -len({row.product_code for row in expected}) // products_per_sheet
    )
    assert all(None not in line and None not in line.values() for line in lines)
    assert (len(index_rows), sum(row.n_filled for row in index_rows)) == (
        len(lines),
        len(expected),
    )


def test_group_matrix_infers_columns_from_header(spark, tmp_path):
    (tmp_path / "m.csv").write_text(
        " c12 ,product_code,rented_for, c0,note\n0,007,work,,x\n,008,party,7.5,y\n"
    )
    cells = read_group_matrix(spark, str(tmp_path / "m.csv")).collect()
    assert sorted(cells) == [("C0_party", "008", 7.5), ("C12_work", "007", 0.0)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unescaped_inch_marks_preserve_record_boundaries(
    spark, tmp_path, line_end, either_size, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 40, "spark.sql.files.maxPartitionNum": 8}
    )
    expected = []
    for n_marks, note in itertools.product(
        range(4), ["plain", 'one\n5\' 2", "two\n\n",\nthree']
    ):
        heights = ["5' 6\"" if n in (0, 3, 4)[:n_marks] else "5ft" for n in range(5)]
        rows = [
            (f"{n_marks}/{n}", height, note if n % 3 else None)
            for n, height in enumerate(heights)
        ]
        quoted = {None: "", note: '"' + note.replace('"', '""') + '"', "plain": "plain"}
        lines = [
            "id,height,note",
            *(f"{key},{height},{quoted[text]}" for key, height, text in rows),
        ]
        (tmp_path / f"{n_marks}-{len(note)}.csv").write_bytes(
            "\n".join(lines).replace("\n", line_end).encode()
        )
        expected += rows
    assert Counter(read_csv(spark, str(tmp_path)).collect()) == Counter(expected)


def test_review_exports_with_inch_marks_are_fully_loaded_and_counted(spark, tmp_path):
    (tmp_path / "review_lines").mkdir()
    texts = ["5' 6\"", "b", '"c\nd"', 'a 3" heel', '"so" tall']
    header = (
        "product_code,rating,rented_for,bra_size,cup_size,size_scaled,review_text\n"
    )
    (tmp_path / "review_lines" / "a.csv").write_text(
        header + "".join(f"1,8,work,34,b,2,{text}\n" for text in texts)
    )
    loaded_rows = (
        exchange.load_review_exports(spark, str(tmp_path)).orderBy("line_no").collect()
    )
    assert [row.review_text for row in loaded_rows] == [
        "5' 6\"",
        "b",
        "c\nd",
        'a 3" heel',
        '"so" tall',
    ]
    assert exchange.audit_review_exports(spark, str(tmp_path)).select(
        "n_lines", "n_loaded"
    ).collect() == [(5, 5)]


def test_rejects_unterminated_quote(spark, tmp_path, either_size):
    (tmp_path / "t.csv").write_text('a,b\n1,2\n3,"open\n5,6\n')
    for reader in (read_csv, read_csv_records):
        with pytest.raises(InvalidInputError, match="record 3 of .*t.csv"):
            reader(spark, str(tmp_path))


def test_reads_long_header_after_leading_blank_lines(spark, tmp_path, either_size):
    long_name = "x\r" * 5000
    (tmp_path / "t.csv").write_bytes(
        f'\ufeff\n\r\na,"{long_name}"\n1,2\n3,4\n'.encode()
    )
    df = read_csv(spark, str(tmp_path))
    assert (df.columns, df.collect()) == (["a", long_name], [("1", "2"), ("3", "4")])


def test_whole_file_and_split_reads_match_on_random_csv(spark, tmp_path, configure):
    rng, n_records = random.Random(3), 0
    for file_index, line_end in enumerate(["\n", "\r\n", "\r"] * 6):
        noise = "".join(
            rng.choices(
                ['"', '"', ",", ",", "\r", "\n", "\r\n", "\n\n", "x", " "], k=300
            )
        )
        # The last line terminates any open quoted field without starting a new one.
        text = f'a,b,c{line_end},{noise}{line_end}x"'
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        normalized_text = text.translate(
            {ord("\r"): "~", ord("\n"): "~", ord(line_end[-1]): "\n"}
        )
        n_records += len(list(csv.reader(io.StringIO(normalized_text))))
    assert read_csv_records(spark, str(tmp_path)).count() == n_records
    whole_file_rows = read_csv(spark, str(tmp_path)).collect()
    configure(
        {settings.WHOLE_FILE_BYTES.key: 0, "spark.sql.files.maxPartitionBytes": 99}
    )
    configure({"spark.sql.files.maxPartitionNum": 4})
    assert (
        len(whole_file_rows) > 300
        and read_csv(spark, str(tmp_path)).collect() == whole_file_rows
    )


def test_header_grouping_reads_compressed_files_and_skips_empty_files(spark, tmp_path):
    contents = {
        "a b.csv": b"x,y\n1,2",
        "b.csv.gz": gzip.compress(b"x,y\n3,4"),
        "c.csv": b"y,x",
        "d.csv": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    groups = group_files_by_header(spark, str(tmp_path)).values()
    assert [[path.rpartition("/")[2] for path in group] for group in groups] == [
        ["a b.csv", "b.csv.gz"],
        ["c.csv"],
    ]


def test_rejects_directory_with_id_column_in_only_some_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "article_id,product_code,prod_name,product_type_name\n900,1,A,Dress\n"
    )
    (tmp_path / "2.csv").write_text(
        "product_code,prod_name,product_type_name\n2,B,Dress\n"
    )
    with pytest.raises(MissingColumnError, match="article_id in some files"):
        read_table(spark, str(tmp_path), schemas.ARTICLES)


@pytest.mark.parametrize(
    "schema", [schemas.SMOOTHED_SCORES, schemas.MEAN_RATINGS, schemas.CATALOG_LABELS]
)
def test_previous_output_in_input_dir_requires_explicit_path(spark, tmp_path, schema):
    path = str(tmp_path / schema.name)
    tables = Tables(spark, str(tmp_path))
    create_local_df(spark, [], schema.ddl).write.parquet(path)
    assert tables.read_stored(schema) is None
    assert tables.using(**{schema.name: path}).read_stored(schema) is not None


def test_compaction_does_not_rewrite_large_part_for_small_merges(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), add_up, max_parts=3)
    for size in (20_000, 1, 2, 3):
        table.merge(spark.range(size).withColumn("n", F.lit(1)))
    assert table.read_uncombined().count() == 20_003
    assert table.read().where("id < 4").orderBy("id").collect() == [
        (0, 4),
        (1, 3),
        (2, 2),
        (3, 1),
    ]
