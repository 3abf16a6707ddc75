"""Tests for interpolation, forward/backward fill and cleaning against hand-computed cases and pandas."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hazeline.operators.interpolation import forward_backward_fill, interpolate
from hazeline.operators.panel import PanelSpec
from hazeline.session import temporary_conf, create_small_dataframe
from hazeline.sources.tables import read_table
from tests.support import LOW_THRESHOLD_CONF, collect_column

PANEL = PanelSpec("city", "day", ("v",), "id")


def create_panel_df(spark, rows, value_type="double"):
    records = [
        (row_id, city, day and date(2020, 1, day), value)
        for row_id, (city, day, value) in enumerate(rows)
    ]
    return create_small_dataframe(
        spark, records, f"id int, city string, day date, v {value_type}"
    )


ROWS_WITH_GAPS = [
    ("A", 1, None),
    ("A", 2, 10),
    ("A", 3, math.nan),
    ("A", 4, None),
    ("A", 6, 50),
    ("A", 8, None),
    ("B", 1, None),
    ("C", 1, 70),
    ("C", 3, None),
]


def test_interpolation_is_time_weighted_and_does_not_extrapolate(spark):
    filled_df = interpolate(create_panel_df(spark, ROWS_WITH_GAPS), PANEL)
    assert collect_column(filled_df, "v", "id") == [
        10,
        10,
        20,
        30,
        50,
        50,
        None,
        70,
        70,
    ]


def test_interpolation_breaks_timestamp_ties_by_id(spark):
    df = create_panel_df(
        spark,
        [("A", 1, 0.1)] + [("A", 2, value) for value in (None, 0.7, None, 9, None)],
    )
    assert collect_column(interpolate(df, PANEL), "v", "id") == [
        0.1,
        0.7,
        0.7,
        0.7,
        9,
        9,
    ]


def test_interpolation_ignores_rows_with_null_key_or_time(spark):
    null_time_rows = [("A", None, 99), ("A", None, None)]
    null_key_rows = [(None, 1, 7), (None, 2, None)]
    df = create_panel_df(
        spark, [*null_time_rows, ("A", 1, None), ("A", 2, 5), *null_key_rows]
    )
    assert collect_column(interpolate(df, PANEL), "v", "id") == [
        99,
        None,
        5,
        5,
        7,
        None,
    ]


def test_interpolation_fills_gaps_across_slices(spark, any_limits):
    gap_rows = [("A", day, None) for day in range(2, 31) for _ in range(3)]
    df = create_panel_df(spark, [("A", 1, 0), *gap_rows, ("A", 31, 30)])
    assert all(
        row.v == pytest.approx(row.day.day - 1)
        for row in interpolate(df, PANEL).collect()
    )


@given(
    st.dictionaries(
        st.tuples(st.sampled_from("AB"), st.integers(0, 10**12)),
        st.none() | st.floats(-1e3, 1e3),
        min_size=25,
    ),
    st.booleans(),
)
def test_interpolation_matches_pandas(spark, observations, use_slicing):
    # pandas interpolates on epoch nanoseconds as doubles, so microsecond precision only holds near 1970.
    start = datetime(1970, 1, 1)
    records = [
        (city, start + timedelta(microseconds=offset), value)
        for (city, offset), value in sorted(observations.items())
    ]
    pdf = (
        pd.DataFrame(records, columns=["city", "at", "v"])
        .astype({"v": float})
        .set_index("at")
    )
    expected = pdf.groupby("city")["v"].transform(
        lambda values: values.interpolate("time", limit_direction="both")
    )
    with temporary_conf(spark, LOW_THRESHOLD_CONF if use_slicing else {}):
        df = create_small_dataframe(
            spark, records, "city string, at timestamp_ntz, v double"
        )
        filled = (
            interpolate(df, PanelSpec("city", "at", ("v",)))
            .orderBy("city", "at")
            .toArrow()
        )
    np.testing.assert_allclose(filled["v"].to_numpy(), expected, atol=1e-6)


def test_strings_are_forward_filled_then_backward_filled(spark, any_limits):
    values = [None, "x", *[None] * 20, "y", None]
    df = create_panel_df(
        spark, [("A", day, value) for day, value in enumerate(values, 1)], "string"
    )
    filled_df = forward_backward_fill(df, PANEL, ["v"])
    assert collect_column(filled_df, "v", "id") == ["x"] * 22 + ["y"] * 2
    assert collect_column(filled_df, "v_from", "id") == [
        "later",
        None,
        *["earlier"] * 20,
        None,
        "earlier",
    ]
