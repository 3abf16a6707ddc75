"""Tests for column expressions and projections against hand-computed cases and Python's built-in parsers."""

import csv
import io
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col
from hazeline.functions.numbers import is_blank, parse_numbers
from hazeline.functions.times import epoch_seconds, hour_start, parse_time
from hazeline.operators import columns
from hazeline.session import create_small_dataframe
from tests.awkward_tables import BAD_DATES
from tests.support import collect_column


def evaluate_expression(spark, expression, values, data_type):
    df = create_small_dataframe(
        spark, enumerate(values), f"position int, v {data_type}"
    )
    return collect_column(df.withColumn("result", expression), "result", "position")


def test_parse_time_accepts_only_valid_dates_in_default_formats(spark):
    inputs = ["2020-02-29", "2020-03-08 02:30:00", *BAD_DATES]
    expected = [datetime(2020, 2, 29), datetime(2020, 3, 8, 2, 30)] + [None] * len(
        BAD_DATES
    )
    assert evaluate_expression(spark, parse_time("v"), inputs, "string") == expected


def test_parse_time_accepts_custom_format(spark):
    inputs = [
        "08/03/2020, 02:30",
        "30/02/2020, 00:00",
        "8/3/2020, 02:30",
        "08/03/2020, 02:30 (est.)",
        "",
        None,
    ]
    timestamps = evaluate_expression(
        spark, parse_time("v", "dd/MM/yyyy, HH:mm"), inputs, "string"
    )
    assert timestamps == [datetime(2020, 3, 8, 2, 30)] + [None] * 5


def test_parse_time_matches_multiple_formats_strictly(spark):
    inputs = [
        "08/03/2020",
        "2020-03-09",
        "2020-03-09 10:00:00",
        '"08/03/2020"',
        "08/03/0000",
        "31/04/2020",
    ]
    timestamps = evaluate_expression(
        spark, parse_time("v", "yyyy-MM-dd", "dd/MM/yyyy"), inputs, "string"
    )
    assert timestamps == [datetime(2020, 3, 8), datetime(2020, 3, 9)] + [None] * 4


def test_hour_start_and_epoch_seconds_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2020, 3, 8, 1, 30),
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 3, 8, 3, 30, 0, 250_000),
    ]
    ntz_type = create_small_dataframe(spark, [], "v timestamp_ntz").schema["v"].dataType
    first, *rest = evaluate_expression(
        spark, epoch_seconds("v", ntz_type), timestamps, "timestamp_ntz"
    )
    assert [seconds - first for seconds in rest] == [3600, 7200.25]
    hours = evaluate_expression(spark, hour_start("v"), timestamps, "timestamp_ntz")
    assert hours == [datetime(2020, 3, 8, hour) for hour in (1, 2, 3)]


def test_epoch_seconds_supports_dates(spark):
    date_type = create_small_dataframe(spark, [], "v date").schema["v"].dataType
    assert evaluate_expression(
        spark,
        epoch_seconds("v", date_type),
        [date(1969, 12, 31), date(1970, 1, 3)],
        "date",
    ) == [-86400, 172800]


def test_fields_are_classified_as_numeric_blank_or_invalid(spark):
    numbers = {
        "0": 0,
        " 1.5 ": 1.5,
        "1e2": 100,
        "+7": 7,
        ".5": 0.5,
        "12.": 12,
        "007.5\t": 7.5,
    }
    blanks = [None, "", "nan", " -NAN "]
    invalid = [
        " ",
        "abc",
        "1d",
        "7f",
        "12,5",
        "N/A",
        "inf",
        "1e999",
        "0x1A",
        "1_0",
        "٣",
        " 5",
    ]
    fields = [*numbers, *blanks, *invalid]
    assert evaluate_expression(
        spark, parse_numbers(array("v"))[0], fields, "string"
    ) == [numbers.get(field) for field in fields]
    assert evaluate_expression(spark, is_blank(col("v")), fields, "string") == [
        field in blanks for field in fields
    ]


def test_sanitize_column_names_replaces_dots_and_rejects_collisions(spark):
    assert columns.sanitize_column_names(spark.range(1).toDF("PM2.5")).columns == [
        "PM2_5"
    ]
    with pytest.raises(ValueError, match="a_b"):
        columns.sanitize_column_names(
            spark.range(1).select("id", "id").toDF("a.b", "a_b")
        )


def test_drops_and_selects_columns(spark):
    df = create_small_dataframe(
        spark, [], "id bigint, city string, day date, aqi double"
    )
    assert columns.drop_columns(df, ["day", "absent"]).columns == ["id", "city", "aqi"]
    with pytest.raises(ValueError, match="absent"):
        columns.drop_columns(df, ["day", "absent"], strict=True)
    columns_by_kind = {
        kind: columns.columns_of_kind(df, kind)
        for kind in ("numeric", "non_numeric", "floating", "text")
    }
    assert columns_by_kind == {
        "numeric": ["id", "aqi"],
        "non_numeric": ["city", "day"],
        "floating": ["aqi"],
        "text": ["city"],
    }
    assert columns.feature_columns(df, "aqi", ["id"]) == ["city", "day"]
