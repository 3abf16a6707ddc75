"""Tests for workload distribution when parsing many uploads and computing medians of their records."""

import numpy as np
import pyarrow as pa

from hazeline import settings
from hazeline.operators import medians
from hazeline.session import temporary_conf
from hazeline.sources.upload_files import parse_scan, scan_uploads


def test_small_upload_parsing_is_balanced_across_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for file_id in range(60 * num_cores):
        (tmp_path / f"{file_id}.csv").write_text(
            "AQI\n" + "1\n" * (1 + file_id // num_cores)
        )
    parsed_df = parse_scan(scan_uploads(spark, str(tmp_path)))
    task_counts_df = (
        parsed_df.selectExpr("input_file_name() as part", "size(cells) as lines")
        .groupBy("part")
        .sum("lines")
    )
    line_counts = [count for _, count in task_counts_df.collect()]
    assert sum(line_counts) == num_cores * sum(range(61))
    assert max(line_counts) < 2 * sum(line_counts) / num_cores


def test_global_medians_aggregate_only_values_near_the_median(spark, monkeypatch):
    values = np.random.default_rng(0).normal(size=5_001)
    data = {
        "spread": values + 3,
        "negative": values - 3,
        "zeros": np.round(values / 4),
        "empty": values * np.nan,
    }
    df = spark.createDataFrame(pa.table(data))
    input_counts = []
    original_histogram = medians._histogram

    def histogram_spy(values_df, *args):
        input_counts.append(values_df.count())
        return original_histogram(values_df, *args)

    monkeypatch.setattr(medians, "_histogram", histogram_spy)
    with temporary_conf(spark, {settings.MEDIAN_ROWS.key: 100}):
        *column_stats, empty_stats = medians.middle_values(df, [], list(data)).first()
    assert [stats["median"] for stats in column_stats] == [
        np.median(column) for column in list(data.values())[:3]
    ]
    assert (empty_stats["count"], empty_stats["median"]) == (0, None)
    assert sum(input_counts) < 500
