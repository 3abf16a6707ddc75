"""Exploratory analysis that profiles the collection before and after missing values are imputed."""

import logging

from pyspark.sql import DataFrame

from hazeline.operators.cleaning import clean_readings
from hazeline.operators.profiling import (
    compute_column_means,
    get_first_rows,
    value_counts,
)
from hazeline.plans.etl import split_and_save
from hazeline.plans.stages import stage
from hazeline.schema import NUMERIC_COLUMNS
from hazeline.sources.csv_tables import write_report

log = logging.getLogger(__name__)


def run_exploration(readings: DataFrame, report_dir: str) -> DataFrame:
    """Return each numeric column's missing count and mean before and after cleaning.

    Rows with a null city are dropped rather than imputed. The first rows and the row counts per city, before and after
    cleaning, are written to the new directory ``report_dir`` along with the cleaned splits.
    """
    with stage("profile"):
        _write_profile_reports(readings, "before", report_dir)
    with stage("clean"):
        cleaned = clean_readings(readings, null_entity="drop")
        _write_profile_reports(cleaned.rows, "after", report_dir)
    split_and_save(cleaned.rows, report_dir)

    dfs_by_phase = {
        "before": readings,
        "interpolated": cleaned.interpolated,
        "after": cleaned.rows,
    }
    before_stats, interpolated_stats, after_stats = (
        compute_column_means(df, NUMERIC_COLUMNS).toDF(
            "column_name", f"rows_{phase}", f"missing_{phase}", f"mean_{phase}"
        )
        for phase, df in dfs_by_phase.items()
    )
    missing_after_interpolation = interpolated_stats.select(
        "column_name", "missing_interpolated"
    )
    return before_stats.join(missing_after_interpolation, "column_name").join(
        after_stats, "column_name"
    )


def _write_profile_reports(df: DataFrame, phase: str, report_dir: str) -> None:
    first_rows = get_first_rows(df, ["reading_id"])
    if log.isEnabledFor(logging.INFO):
        log.info(
            "first rows %s cleaning:\n%s",
            phase,
            first_rows.toPandas().to_string(index=False),
        )
    write_report(first_rows, f"{report_dir}/first_rows_{phase}", ["row_no"])
    write_report(
        value_counts(df, "city"), f"{report_dir}/rows_per_city_{phase}", ["place"]
    )
