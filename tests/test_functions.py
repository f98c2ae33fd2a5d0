"""Tests for column expressions, using synthetic and deliberately malformed input."""

import random
import re
import sys
from contextlib import suppress
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_seconds

from tests.building import create_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tillwatch.functions.geo import KM_PER_DEGREE, great_circle_km, speed_kmps
from tillwatch.functions.ids import composite_row_key, surrogate_row_id
from tillwatch.functions.numbers import parse_as, format_double
from tillwatch.functions.times import (
    epoch_seconds,
    format_month,
    period_start,
    utc_literal,
    utc_date,
    parse_timestamp,
)


def assert_expression_results(spark, input_type, expression, cases):
    df = create_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert_rows_equal(df.select("value", expression), list(cases.items()))


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    invalid = [
        None,
        "",
        "2023-02-29 00:00:00",
        "31-04-2024 00:00:00",
        "0000-01-01 00:00:00",
        "01-01-0000 00:00:00",
        "2024-00-10 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01 10:00:00\n",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00.0",
        "2024-01-01T10:00:00",
        "2024-1-1 10:00:00",
        "２０２４-01-01 10:00:00",
    ]
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "29-02-2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "10-10-1582 00:00:00": datetime(1582, 10, 10),
        "31-12-9999 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    assert_expression_results(
        spark, "STRING", parse_timestamp("value"), valid | dict.fromkeys(invalid)
    )


def test_fuzzed_timestamps_parse_only_if_they_round_trip(spark):
    def parse_strict(text):
        for fmt in ("%Y-%m-%d %H:%M:%S", "%d-%m-%Y %H:%M:%S"):
            with suppress(ValueError):
                parsed = datetime.strptime(text, fmt)
                if parsed.strftime(fmt.replace("%Y", f"{parsed.year:04d}")) == text:
                    return parsed
        return None

    rng, texts = random.Random(6), []
    for _ in range(4000):
        characters = list(
            rng.choice(
                ["2024-02-28 23:59:59", "30-01-1900 00:00:00", "0001-10-31 12:30:00"]
            )
        )
        for _ in range(2):
            characters[rng.randrange(19)] = rng.choice(
                [*"0123456789" * 3, *"-: T+.Z", "", "00"]
            )
        texts.append("".join(characters))
    assert_expression_results(
        spark,
        "STRING",
        parse_timestamp("value"),
        {text: parse_strict(text) for text in texts},
    )


def test_date_month_and_hour_use_utc(spark):
    df = create_df(
        spark, "text STRING", [("2024-03-01 00:10:00",), ("1969-12-31 23:59:59",)]
    )
    df = df.select(epoch_seconds("text").alias("second"))
    hour = timestamp_seconds(period_start("second", 3600))
    assert_rows_equal(
        df.select(
            utc_date("second"),
            format_month(utc_date("second")),
            hour,
            hour >= utc_literal("2024-03-01"),
        ),
        [
            (date(2024, 3, 1), "2024-03", datetime(2024, 3, 1), True),
            (date(1969, 12, 31), "1969-12", datetime(1969, 12, 31, 23), False),
        ],
    )


def test_parse_as_integer_requires_ascii_digits_within_range(spark):
    invalid = dict.fromkeys(
        [
            "",
            " 1",
            "1 ",
            "1\n",
            "1.0",
            "1e3",
            "0x10",
            "1_000",
            "--1",
            "٣",
            "9223372036854775808",
        ]
    )
    valid = {
        "+7": 7,
        "-7": -7,
        "00501": 501,
        "0" * 30 + "1": 1,
        "9007199254740993": 2**53 + 1,
    }
    assert_expression_results(
        spark, "STRING", parse_as("value", "BIGINT"), valid | invalid
    )
    assert_expression_results(
        spark,
        "STRING",
        parse_as("value", "INT"),
        {"2147483647": 2**31 - 1, "2147483648": None},
    )


def test_parse_as_double_requires_finite_decimal(spark):
    invalid = dict.fromkeys(
        ["", ".", "NaN", "Infinity", "1e999", "12d", "1f", "0x1p3", " 1", "1,5", "1e"]
    )
    valid = {"12": 12.0, "-1.5": -1.5, ".5": 0.5, "5.": 5.0, "+1.25E2": 125.0}
    assert_expression_results(
        spark, "STRING", parse_as("value", "DOUBLE"), valid | invalid
    )


def test_format_double_uses_shortest_representation(spark):
    cases = {
        12.0: "12.0",
        12.35: "12.35",
        0.001: "0.001",
        9999999.0: "9999999.0",
        1.25e7: "1.25E7",
        5e-4: "5.0E-4",
        2e23: "2.0E23",
        -2.82879384806159e17: "-2.82879384806159E17",
        1.2345678901234567e-5: "1.2345678901234568E-5",
        None: None,
    }
    assert_expression_results(spark, "DOUBLE", format_double("value"), cases)


POINTS = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(POINTS, POINTS), min_size=20, max_size=40))
def test_distance_is_symmetric_and_zero_for_equal_points(spark, pairs):
    df = create_df(
        spark,
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
        [(*origin, *destination) for origin, destination in pairs],
    )
    distances_df = df.select(
        *(great_circle_km(*columns) for columns in ("abcd", "cdab", "abab"))
    )
    for forward_km, reverse_km, same_point_km in collect_sorted_rows(distances_df):
        assert forward_km == reverse_km
        assert 0 <= forward_km <= 180 * KM_PER_DEGREE + 1e-6
        assert same_point_km == 0


def test_distance_for_one_degree_and_antipodal_points(spark):
    latitudes = [random.Random(seed).uniform(-90, 90) for seed in range(300)]
    cases = [
        (40.0, -74.0, 41.0, -74.0, 1.0),
        (0.0, 179.5, 0.0, -179.5, 1.0),
        (None, 0.0, 0.0, 0.0, None),
    ]
    cases += [(latitude, 0.0, -latitude, 180.0, 180.0) for latitude in latitudes]
    df = create_df(
        spark, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, degrees DOUBLE", cases
    )
    for km, degrees in collect_sorted_rows(
        df.select(great_circle_km(*"abcd"), "degrees")
    ):
        assert km == (
            None
            if degrees is None
            else pytest.approx(degrees * KM_PER_DEGREE, rel=1e-7)
        )


def test_speed_is_max_double_for_non_positive_elapsed_time(spark):
    df = create_df(
        spark,
        "km DOUBLE, seconds BIGINT",
        [(10.0, 40), (0.0, 0), (5.0, -1), (None, 0), (1.0, None)],
    )
    max_double = sys.float_info.max
    assert_rows_equal(
        df.select(speed_kmps("km", "seconds")),
        [(0.25,), (max_double,), (max_double,), (None,), (None,)],
    )


def test_surrogate_ids_are_unique_and_deterministic_only_with_key_columns(spark):
    def generate_ids(*key_columns):
        return {
            row_id
            for (row_id,) in collect_sorted_rows(
                spark.range(200).select(surrogate_row_id(*key_columns))
            )
        }

    deterministic_ids = generate_ids("id")
    random_ids = generate_ids()
    assert len(deterministic_ids) == len(random_ids) == 200
    assert all(
        re.fullmatch("[0-9a-f]{32}", row_id)
        for row_id in deterministic_ids | random_ids
    )
    assert generate_ids("id") == deterministic_ids
    assert generate_ids().isdisjoint(random_ids)


def test_composite_key_is_identical_for_both_timestamp_formats(spark):
    texts = [
        "2024-03-10 02:30:00",
        "10-03-2024 02:30:00",
        "9999-12-31 23:59:59",
        "never",
    ]
    df = create_df(
        spark, "card BIGINT, text STRING", [(5, text) for text in texts]
    ).withColumn("ts", parse_timestamp("text"))
    expected = [
        ("5_20240310023000",),
        ("5_20240310023000",),
        ("5_99991231235959",),
        (None,),
    ]
    assert_rows_equal(df.select(composite_row_key("card", "ts")), expected)
