"""Tests for column expressions against hand-computed values. The malformed inputs are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from hemline.functions import (
    csv_records,
    dates,
    draws,
    keys,
    measurements,
    numeric,
    text,
)
from hemline.scaling.frames import create_local_df


@pytest.fixture
def check(spark):
    def assert_column_results(
        column_fn, cases: dict, data_type: str = "string"
    ) -> None:
        input_df = create_local_df(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        results = [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ]
        for (value, expected), actual in zip(cases.items(), results, strict=True):
            assert actual == (
                pytest.approx(expected) if isinstance(expected, float) else expected
            ), repr(value)

    return assert_column_results


def test_height(check):
    valid = {
        "5' 8\"": 172.72,
        "5ft 6in": 167.64,
        "5ft": 152.4,
        "6'": 182.88,
        "\xa0 5' 10\"\n": 177.8,
    }
    edge_cases = {
        "5' 8' x": 172.72,
        "5ft2ft": 157.48,
        "+5'-1": 149.86,
        "5''": 152.4,
        "5'i\"n1": 154.94,
    }
    invalid = [
        None,
        "",
        "' 8\"",
        "5.5ft",
        "5ft 6in 2",
        "5' ab",
        "5FT",
        "168",
        "5ft 4'",
        "５'",
        "9" * 400 + "'",
    ]
    check(measurements.height_cm, valid | edge_cases | dict.fromkeys(invalid))


def test_weight(check):
    valid = {
        "130lbs": 58.96696,
        " 130 LBS": 58.96696,
        "137.5lbs": 62.3689,
        "1e2": 45.3592,
    }
    check(
        measurements.weight_kg,
        valid | dict.fromkeys([None, "lbs", "n/a", "nan", "60kg"]),
    )


def test_size(check):
    valid = {
        "8": 8.0,
        " 12.5 petite": 12.5,
        "5.": 5.0,
        ".5": 0.5,
        "08W": 8.0,
        "1e3": 1.0,
    }
    check(
        measurements.size_number,
        valid | dict.fromkeys([None, "", ".", "1.2.3", "5..", "size 8", "-2"]),
    )


def test_bust(check):
    valid = {
        "34d": ["34", "d"],
        " 34D+ ": ["34", "d"],
        "34DD/E": ["34", "dd/e"],
        "34+": ["34", ""],
    }
    invalid = dict.fromkeys(
        [None, "", "34", "d", "34 d", "34d\ne"], ["unknown", "unknown"]
    )
    check(lambda bust: F.array(*measurements.split_bust(bust)), valid | invalid)


def test_shop_labels_and_ratings(check):
    check(
        measurements.band_label,
        {34.0: "34", 33.5: "unknown", None: "unknown"},
        "double",
    )
    check(measurements.cup_label, {" DD+ ": "dd", "+": "", None: "unknown"})
    check(
        measurements.ten_point_rating,
        {"5": 10.0, " 2.25 ": 4.5, "5.5": 10.0, "-1": 0.0, "NaN": None, None: None},
    )
    check(
        measurements.fit_value, {"fit": 1, "small": -1, "large": -1, "Fit": 0, None: 0}
    )


def test_decimal_parsing_is_stricter_than_cast(check):
    valid = {"5.": 5.0, "-.5": -0.5, "+1E-2": 0.01, "\u30007\t": 7.0}
    check(
        numeric.decimal_number,
        valid | dict.fromkeys(["", ".", "1d", "0x1p3", "Infinity", "1e999", "1,5"]),
    )


def test_integer_parsing_preserves_precision(check):
    check(
        numeric.whole_number,
        {
            "9007199254740993.0": 9007199254740993,
            " -07 ": -7,
            "7.5": None,
            "9" * 20: None,
        },
    )


def test_keys(check):
    codes = {
        "108775": "0000108775",
        "\xa0 7\n": "0000000007",
        "12345678901": "12345678901",
        " ": None,
        None: None,
    }
    check(keys.standard_code, codes)
    check(
        lambda occasion: keys.context_key(F.lit(3), occasion),
        {"work": "C3_work", "": "C3_", None: None},
    )
    tags = {
        "cluster_3_work": "C3_work",
        "cluster_3_rent_work": "C3_work",
        "cluster_03_rent_rent_a": "C03_rent_a",
    }
    check(
        keys.context_from_tag,
        tags
        | dict.fromkeys([None, "cluster_3_", "cluster_x_a", " cluster_3_a", "C3_a"]),
    )


def test_whitespace_list_matches_unicode_property(spark):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    )
    whitespace = (
        spark.range(1)
        .select(F.regexp_replace(F.lit(characters), r"\P{IsWhite_Space}", ""))
        .first()[0]
    )
    assert whitespace == text.WHITE_SPACE


def test_tokenization_and_bigrams(check):
    check(
        text.words,
        {"Black-tie É_1 a 10½ Café": ["black", "tie", "é_1", "10½", "café"], "": []},
    )
    check(
        text.fused_words,
        {
            "Don't wear 2 red-blue\xa0dresses, x1!": [
                "dont",
                "wear",
                "redblue",
                "dresses",
            ]
        },
    )
    terms = {"aa bb cc": ["aa", "bb", "cc", "aa bb", "bb cc"], "aa": ["aa"], "": []}
    check(lambda value: text.append_bigrams(text.words(value)), terms)


def test_csv_fields(check):
    records = {
        "": [],
        ",": [None, None],
        'a,"b,""c""\n",""': ["a", 'b,"c"\n', None],
        '"""",x': ['"', "x"],
    }
    check(
        lambda record: F.transform(
            csv_records.split_record(record), csv_records.unquote
        ),
        records,
    )
    check(
        csv_records.quote,
        {"a b": "a b", 'a"b': '"a""b"', "a,b": '"a,b"', "a\rb": '"a\rb"'},
    )
    check(
        csv_records.header_names,
        {'\ufeff"A, b", Colour--Group (Name)': ["a_b", "colour_group_name"]},
    )
    assert csv_records.standard_name(" Colour--Group (Name)") == "colour_group_name"


def test_date_functions_use_utc(check):
    month_end = datetime(2024, 1, 31, 23, 59, 59, 999999, UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    check(
        dates.utc_date,
        {month_end: date(2024, 1, 31), pre_epoch: date(1969, 12, 31), None: None},
        "timestamp",
    )
    check(dates.utc_month, {month_end: date(2024, 1, 1)}, "timestamp")


def test_draws_are_uniform_and_independent(spark):
    draw_cols = [
        draws.draw(3, "id", salt, seed) for salt, seed in (("a", 1), ("b", 1), ("a", 2))
    ]
    counts = Counter(map(tuple, spark.range(27_000).select(draw_cols).collect()))
    assert len(counts) == 27
    assert all(850 < count < 1150 for count in counts.values())


def test_trims_only_codes_that_may_have_surrounding_whitespace(check, monkeypatch):
    whitespace_cases = {
        code: "0000000007"
        for space in text.WHITE_SPACE
        for code in (f"{space}7", f"7{space}")
    }
    check(
        keys.standard_code,
        whitespace_cases
        | {"": None, "é": "000000000é", "7\x7f": "000000007\x7f", "1 2": "00000001 2"},
    )
    monkeypatch.setattr(keys, "trim", lambda code: F.raise_error(code).cast("string"))
    check(
        keys.standard_code,
        {"108775": "0000108775", "0000108775": "0000108775", "!é ~": "000000!é ~"},
    )
