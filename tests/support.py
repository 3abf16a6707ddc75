"""Shared test helpers for building small tables, locating test data and comparing results with DuckDB."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline import settings
from hazeline.models import boosting, selection
from hazeline.schema import TABLE_SCHEMAS

# Thresholds low enough that a few hundred rows trigger the code paths for hot keys and large lookup tables.
LOW_THRESHOLD_CONF = {
    settings.SLICE_ROWS.key: 7,
    settings.MEDIAN_ROWS.key: 20,
    settings.BROADCAST_BYTES.key: 1,
}


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def cache_model_fits() -> Iterator[None]:
    """Memoize model fits within this context, keyed by learner, parameters and training data."""
    cache = {}

    def memoize(name, fit):
        def cached_fit(*args):
            *params, df, features, label = args
            data_fingerprint = df.agg(
                count("*"), F.sum(F.hash(*features, label))
            ).first()
            if (key := (name, repr(params), data_fingerprint)) not in cache:
                cache[key] = fit(*args)
            return cache[key]

        return cached_fit

    with pytest.MonkeyPatch.context() as patch:
        for name, learner in selection.LEARNERS.items():
            patch.setitem(selection.LEARNERS, name, memoize(name, learner))
        for module in (boosting, selection):
            patch.setattr(
                module, "fit_together", memoize("booster", module.fit_together)
            )
        yield


def create_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def create_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows),
        StructType.fromDDL(TABLE_SCHEMAS[table_name]),
    )


def read_arrow_table(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_csv_folder(folder: str | Path) -> pd.DataFrame:
    files = sorted(Path(folder).glob("*.csv"))
    return pd.concat(
        [pd.read_csv(path, float_precision="round_trip") for path in files],
        ignore_index=True,
    )


def collect_column(df: DataFrame, column: str, order_by: str) -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    for name, left, right in zip(
        actual.column_names,
        actual.sort_by(order).columns,
        expected.sort_by(order).columns,
    ):
        if pa.types.is_floating(left.type):
            assert left.is_null().to_pylist() == right.is_null().to_pylist(), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name
