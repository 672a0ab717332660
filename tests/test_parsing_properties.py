"""Property tests comparing the parsing expressions with Python reference implementations on random strings."""

from __future__ import annotations

import csv
import io
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from hemline.functions import csv_records, measurements, text
from hemline.scaling.frames import create_local_df
from hemline.sources.csv_files import read_written_csv
from hemline.sources.sinks import write_csv


def generate_random_strings(
    tokens: list[str], max_tokens: int, count: int = 5000
) -> list[str]:
    rng = random.Random(5)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def evaluate_expression(spark, build_expr, values: list[str]) -> list:
    df = create_local_df(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(build_expr(F.col("value"))).collect()]


def parse_number_or_none(convert, raw: str):
    try:
        number = convert(raw)
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def plain_height(raw: str) -> float | None:
    cleaned = re.sub("in", "", re.sub('"', "", raw))
    feet, *rest = cleaned.split("'" if "'" in cleaned else "ft")
    parts = [
        parse_number_or_none(int, feet),
        parse_number_or_none(int, rest[0].strip() or "0") if rest else None,
    ]
    return None if None in parts else (12 * parts[0] + parts[1]) * 2.54


def plain_weight(raw: str) -> float | None:
    pounds = parse_number_or_none(float, re.sub("lbs", "", raw.lower()))
    return pounds and pounds * 0.453592


def plain_size(raw: str) -> float | None:
    return parse_number_or_none(float, re.match("[0-9.]*", raw.strip())[0])


def plain_fused_words(raw: str) -> list[str]:
    cleaned = "".join(
        char for char in raw.lower() if char.isspace() or re.match(r"[^\W\d]", char)
    )
    return [word for word in cleaned.split() if len(word) > 1]


_SAMPLE_CHARACTERS = [*"aBé İßΣσ_-'7½Ⅷ٣옷😀𝐀\n\xa0", "\u0301"]


@pytest.mark.parametrize(
    ("build", "plain", "pieces", "longest"),
    [
        (
            measurements.height_cm,
            plain_height,
            [*"5501'' \"-+.in\xa0", "ft", "ft", "in"],
            6,
        ),
        (
            measurements.weight_kg,
            plain_weight,
            [*"1190.eE-+ d", "lbs", "LBS", "inf"],
            6,
        ),
        (measurements.size_number, plain_size, [*"108.. \tW-e"], 5),
        (
            text.words,
            lambda raw: re.findall(r"\w\w+", raw.lower()),
            _SAMPLE_CHARACTERS,
            12,
        ),
        (text.fused_words, plain_fused_words, _SAMPLE_CHARACTERS, 12),
    ],
    ids=["height", "weight", "size", "words", "fused_words"],
)
def test_expression_matches_python_reference(spark, build, plain, pieces, longest):
    values = generate_random_strings(pieces, longest)
    expected = list(map(plain, values))
    assert sum(map(bool, expected)) > 100
    assert [
        case
        for case in zip(values, evaluate_expression(spark, build, values), expected)
        if case[1] != case[2]
    ] == []


def test_split_record_parses_stdlib_csv_writer_output(spark):
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [
        value.split("|") for value in generate_random_strings([*'a,"\\ \r\n||😀'], 10)
    ]
    parsed = evaluate_expression(
        spark,
        lambda line: F.transform(csv_records.split_record(line), csv_records.unquote),
        [*map(to_csv_line, records)],
    )
    assert parsed == [[field or None for field in record] for record in records]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    values = generate_random_strings(
        [*'a,""\\ \t\r\n#\x00\x85\ufeff\u2028\uffff😀', "null", "\\N"], 5
    )
    rows = [(value, number, value) for number, value in enumerate(values)]
    ddl = "first string, number bigint, last string"
    write_csv(create_local_df(spark, rows, ddl), str(tmp_path))
    read_back = read_written_csv(spark, str(tmp_path), ddl).orderBy("number").collect()
    assert [
        pair
        for pair in zip(values, read_back, strict=True)
        if pair[1][::2] != (pair[0] or None,) * 2
    ] == []
