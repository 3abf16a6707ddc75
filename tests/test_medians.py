"""Tests for exact and approximate medians and median imputation."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazeline import settings
from hazeline.operators.median_fill import (
    fill_with_group_medians,
    fill_with_median_cascade,
)
from hazeline.operators.medians import column_medians, middle_values
from hazeline.operators.panel import PanelSpec
from hazeline.queries import cleaning, profiling
from hazeline.schema import NUMERIC_COLUMNS
from hazeline.session import temporary_conf, create_small_dataframe
from tests.support import collect_column, read_arrow_table


def test_medians_skip_missing_values_and_average_the_middle_two(spark):
    df = create_small_dataframe(
        spark,
        [(v, None) for v in (4, 1, None, 3, math.nan, 2)],
        "v double, empty double",
    )
    assert column_medians(df, ["v", "empty"]) == {"v": 2.5, "empty": None}


@given(
    st.lists(
        st.lists(st.none() | st.integers(0, 3) | st.floats(-1e6, 1e6), min_size=1),
        min_size=8,
        max_size=30,
    )
)
def test_histograms_find_middle_ranks_per_group(spark, groups):
    df = create_small_dataframe(
        spark,
        [(key, v) for key, values in enumerate(groups) for v in values],
        "key int, v double",
    )
    with temporary_conf(spark, {settings.MEDIAN_ROWS.key: 2}):
        group_stats = collect_column(middle_values(df, ["key"], ["v"]), "v", "key")
    for values, stats in zip(groups, group_stats, strict=True):
        ranked = dict(enumerate(sorted(v for v in values if v is not None), 1))
        assert stats[:4] == (
            len(ranked),
            *[ranked.get(len(ranked) // 2 + offset) for offset in range(3)],
        )
        assert stats["median"] == (
            pytest.approx(np.median(list(ranked.values()))) if ranked else None
        )


def test_histogram_medians_are_exact_on_edge_case_distributions(spark):
    distributions = {
        "spread": "double(hash(id))",
        "ascending": "double(id)",
        "crowded": "1000 + pmod(hash(id), 100000) * 1e-12",
        "one_value_in_the_middle": "if(id % 3 = 0, 0d, hash(id))",
        "two_halves": "if(id % 2 = 0, -1d, 1e300)",
        "tiny": "(id % 7 - 2) * 5e-324",
        "mostly_missing": "if(id % 20000 = 0, double(id), null)",
    }
    df = spark.range(0, 120_000, 1, 7).selectExpr(
        *[f"{expr} as {name}" for name, expr in distributions.items()]
    )
    with temporary_conf(spark, {settings.MEDIAN_ROWS.key: 100}):
        assert (
            column_medians(df, list(distributions))
            == df.toArrow().to_pandas().median().to_dict()
        )


def test_median_cascade_includes_values_imputed_at_earlier_levels(spark):
    cases = [
        ("A", date(2020, 1, 1), 10, 10),
        ("A", date(2020, 1, 2), None, 10),
        ("A", date(2020, 1, 3), None, 10),
        ("A", date(2020, 2, 1), 20, 20),
        ("A", date(2020, 2, 2), 30, 30),
        ("A", date(2020, 2, 3), 40, 40),
        ("A", date(2020, 3, 1), None, 15),
        ("A", date(2021, 1, 1), None, 17.5),
        ("A", date(2022, 1, 1), 100, 100),
        ("B", date(2020, 1, 1), None, 18.75),
        ("C", date(2020, 1, 1), 200, 200),
    ]
    df = create_small_dataframe(
        spark, cases, "city string, day date, v double, expected double"
    )
    for limit in (settings.MEDIAN_ROWS.default, 2):
        with temporary_conf(spark, {settings.MEDIAN_ROWS.key: limit}):
            filled_rows = fill_with_median_cascade(
                df, PanelSpec("city", "day", ("v",))
            ).collect()
        assert len(filled_rows) == len(cases)
        assert all(row.v == row.expected for row in filled_rows)


def test_group_median_fill_skips_null_keys_regardless_of_row_count(spark, any_limits):
    df = spark.range(100).selectExpr(
        "if(id < 4, 'A', null) as city", "if(id % 2 = 0, 1d, null) as v"
    )
    filled_df = fill_with_group_medians(df, ["v"], [["city"]])
    assert filled_df.selectExpr("count(*)", "count(v)").first() == (100, 52)


def test_grouping_keys_must_be_subset_of_previous_level(spark):
    with pytest.raises(ValueError, match="subset"):
        fill_with_group_medians(
            create_small_dataframe(spark, [], "a int, b int, v double"),
            ["v"],
            [["a"], ["a", "b"]],
        )


def assert_near_median(estimate, values):
    if values.empty:
        assert math.isnan(estimate)
    else:
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * len(values) + 1
        )


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write readings with enough distinct values per city to force quantile sketch compression."""
    rng = np.random.default_rng(2)
    data_dir = tmp_path_factory.mktemp("dense")
    num_rows = 60_000
    numeric_data = {
        name: np.where(rng.random(num_rows) < 0.2, np.nan, rng.lognormal(size=num_rows))
        for name in NUMERIC_COLUMNS
    }
    key_data = {
        "reading_id": np.arange(num_rows),
        "city": rng.choice(["A", "B", None], num_rows),
    }
    pq.write_table(pa.table(key_data | numeric_data), data_dir / "readings.parquet")
    return str(data_dir)


def test_approx_medians_differ_from_exact_on_high_cardinality_data(spark, dense_dir):
    readings = read_arrow_table(dense_dir, "readings").to_pandas()
    estimates = profiling.approx_column_medians(spark, dense_dir).collect()
    assert any(
        abs((readings[name] < estimate).sum() - count / 2) > 2
        for name, count, estimate in estimates
    )
    filled_df = (
        cleaning.approx_median_fill(spark, dense_dir)
        .where("city = 'A'")
        .select(*NUMERIC_COLUMNS)
    )
    fill_values = filled_df.toArrow().to_pandas().mode()
    city_readings = readings.loc[readings["city"] == "A", list(NUMERIC_COLUMNS)]
    assert (
        (city_readings < fill_values.iloc[0]).sum() - city_readings.count() / 2
    ).abs().max() > 2


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "dense_dir"])
def test_approx_medians_and_imputed_values_are_within_rank_error_bound(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    readings = (
        read_arrow_table(data_dir, "readings")
        .to_pandas()
        .set_index("reading_id")
        .sort_index()
    )
    estimates = (
        profiling.approx_column_medians(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("column_name")
    )
    filled = (
        cleaning.approx_median_fill(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("reading_id")
        .sort_index()
    )
    numeric_cols = list(NUMERIC_COLUMNS)
    assert (
        filled["filled_count"]
        == filled[numeric_cols].count(axis=1) - readings[numeric_cols].count(axis=1)
    ).all()
    for name in NUMERIC_COLUMNS:
        observed = readings[name].dropna()
        assert estimates.loc[name, "value_count"] == len(observed)
        assert_near_median(estimates.loc[name, "median_estimate"], observed)
        assert filled.loc[observed.index, name].equals(observed)
        for city, fill_values in filled[readings[name].isna()].groupby(
            "city", dropna=False
        )[name]:
            city_values = observed[readings["city"] == city]
            assert fill_values.nunique(dropna=False) == 1
            assert_near_median(
                fill_values.iloc[0], observed if city_values.empty else city_values
            )
