"""Tests for the text, geospatial, time and wind SQL expressions."""

import re
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormlake.functions import geo, text, times, wind
from tests.builders import make_dataframe
from tests.comparison import collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def evaluate(spark, expression: str, schema: str, inputs) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        value
        for (value,) in collect_rows(
            make_dataframe(spark, schema, rows).selectExpr(expression)
        )
    ]


def check(spark, expression: str, schema: str, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, schema, expected))) == expected
    )


@pytest.mark.usefixtures("either_mode")
def test_parse_integer(spark):
    valid_cases = {
        "65": 65,
        "+65": 65,
        "065": 65,
        " 65\t": 65,
        "65.7": 65,
        "-98.9": -98,
        ".5": 0,
        ".": 0,
    }
    boundary_cases = {
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
        "2147483648": None,
    }
    invalid_cases = dict.fromkeys(
        (None, "", "-", "1e2", "N/A", "1.2.3", "6 5", "６５", "65L")
    )
    check(
        spark,
        text.parse_integer("t"),
        "t string",
        valid_cases | boundary_cases | invalid_cases,
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789.+- \te\x7f", max_size=12), min_size=60, max_size=120)
)
def test_parse_integer_matches_python_reference(spark, texts):
    def parse_in_python(value: str) -> int | None:
        match = re.fullmatch(
            r"([+-]?)(?=[0-9.])([0-9]*)(\.[0-9]*)?", value.strip(" \t\x7f")
        )
        number = int(f"{match[1]}0{match[2]}") if match else None
        return number if match and -(2**31) <= number < 2**31 else None

    assert evaluate(spark, text.parse_integer("t"), "t string", texts) == list(
        map(parse_in_python, texts)
    )


@pytest.mark.usefixtures("either_mode")
def test_field_trims_only_spaces_and_returns_null_when_out_of_bounds(spark):
    expected = {"a, b ,c": "b", "a,\tb": "\tb", "a,": "", "a": None}
    check(spark, text.field("split(t, ',')", 1), "t string", expected)


def test_base_name(spark):
    check(
        spark,
        text.base_name("t"),
        "t string",
        {"a/b/c d%20.nc": "c d%20.nc", "a/": "", "a": "a"},
    )


@pytest.mark.usefixtures("either_mode")
def test_parse_latitude_and_longitude(spark):
    malformed = dict.fromkeys(
        (None, "", "28N", "28.00N", "28.0n", " 28.0N", "-8.0N", "+8.0N", ".5N")
    )
    latitudes = {
        "28.0N": 28.0,
        "005.5S": -5.5,
        "90.0S": -90.0,
        "90.1N": None,
        "0028.0N": None,
    }
    check(
        spark,
        geo.parse_latitude("t"),
        "t string",
        latitudes | malformed | {"28.0N\n": None},
    )
    longitudes = {
        "94.8W": -94.8,
        "179.9E": 179.9,
        "180.0E": -180.0,
        "180.1W": None,
        "28.0N": None,
    }
    check(spark, geo.parse_longitude("t"), "t string", longitudes)


@pytest.mark.usefixtures("either_mode")
def test_parse_timestamp(spark):
    valid_cases = {
        ("20240229", "2359"): datetime(2024, 2, 29, 23, 59),
        ("20230312", "0230"): datetime(2023, 3, 12, 2, 30),
        ("00010101", "0000"): datetime(1, 1, 1),
        ("15821010", "0600"): datetime(1582, 10, 10, 6),
    }
    invalid_dates = (
        None,
        "19000229",
        "20230431",
        "20231301",
        "20230100",
        "00000101",
        "+0230801",
        "2023081 ",
    )
    invalid_times = (None, "2400", "0060", "600", "06000", "-000", " 600", "6.00")
    invalid_inputs = [(date, "0000") for date in invalid_dates] + [
        ("20230801", time) for time in invalid_times
    ]
    check(
        spark,
        times.parse_timestamp("d", "t"),
        "d string, t string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.usefixtures("either_mode")
def test_parse_ordinal_timestamp_accepts_day_366_only_in_leap_years(spark):
    expected = {"2024366235959": datetime(2024, 12, 31, 23, 59, 59)}
    invalid_inputs = (
        "2023366000000",
        "2023000000000",
        "2023001240000",
        "2023001000060",
        "0000001000000",
    )
    check(
        spark,
        times.parse_ordinal_timestamp("t"),
        "t string",
        expected | dict.fromkeys(invalid_inputs),
    )


def test_add_duration_ignores_daylight_saving(spark):
    expected = {datetime(2023, 11, 4): datetime(2023, 11, 6)}
    check(spark, times.add_duration("t", timedelta(days=2)), "t timestamp", expected)


def test_wind_categories_change_exactly_at_thresholds(spark):
    expected = {
        None: None,
        -98: "Non_Hurricane",
        63: "Non_Hurricane",
        64: "Cat_1",
        82: "Cat_1",
        83: "Cat_2",
    }
    expected |= {
        95: "Cat_2",
        96: "Cat_3",
        112: "Cat_3",
        113: "Cat_4",
        136: "Cat_4",
        137: "Cat_5",
    }
    check(spark, wind.wind_category("w"), "w int", expected)


def test_distance_and_initial_bearing(spark):
    segments = [
        (10, 20, 10, 20),
        (0, 179.5, 0, -179.5),
        (10, 20, 11, 20),
        (10, 20, -10, -160),
        (90, 0, 80, 0),
    ]
    columns = ("a", "b", "c", "d")
    schema = "a double, b double, c double, d double"
    degrees = [
        km / geo.KM_PER_DEGREE
        for km in evaluate(spark, geo.distance_km(*columns), schema, segments)
    ]
    assert degrees == pytest.approx([0, 1, 1, 180, 10])
    assert evaluate(spark, geo.initial_bearing_degrees(*columns), schema, segments) == [
        None,
        90,
        0,
        None,
        None,
    ]
