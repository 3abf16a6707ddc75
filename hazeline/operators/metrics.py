"""Regression error metrics. A valid pair is a row whose label and prediction are both non-null and non-NaN."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from hazeline.functions import bands
from hazeline.functions.numbers import null_if_nan
from hazeline.operators.columns import aggregate
from hazeline.operators.joins import join_lookup

HISTOGRAM_BINS = 30

# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def residual(label_col: str, prediction_col: str) -> Column:
    """Return the label minus the prediction, or null if either is null or NaN."""
    return null_if_nan(label_col) - null_if_nan(prediction_col)


def r2_from_errors(
    pair_count: Column, mse: Column, variance: Column, is_constant_label: Column
) -> Column:
    """Compute R2 (1 - SSE/SST) from the mean squared error and the label's population variance.

    Returns null for fewer than two valid pairs. If the label is constant, returns 1 for a perfect fit and 0 otherwise.
    """
    return (
        when(pair_count < 2, None)
        .when(is_constant_label, (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, variance))
    )


def error_aggregates(label_col: str, prediction_col: str) -> list[Column]:
    """Build aggregates for ``row_count``, ``pair_count``, ``label_variance``, ``mean_residual``, ``rmse`` and ``r2``.

    Each uses a fixed-size buffer per group, so they support partial aggregation and stateful streaming.
    """
    error = residual(label_col, prediction_col)
    label = when(error.isNotNull(), col(label_col))
    pair_count = count(error)
    mse = avg(error * error)
    variance = var_pop(label)
    return [
        count("*").alias("row_count"),
        pair_count.alias("pair_count"),
        variance.alias("label_variance"),
        avg(error).alias("mean_residual"),
        sqrt(mse).alias("rmse"),
        r2_from_errors(pair_count, mse, variance, F.min(label) == F.max(label)).alias(
            "r2"
        ),
    ]


def error_summary(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``error_aggregates`` per group, or over the whole table if ``keys`` is empty."""
    return df.groupBy(*keys).agg(*error_aggregates(label_col, prediction_col))


def errors_by_band(
    df: DataFrame, label_col: str, prediction_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics per group and severity band of the label, with a group subtotal as category ``All``."""
    pairs = _filter_valid_pairs(df, label_col, prediction_col).withColumn(
        "category", bands.category(col(label_col))
    )
    grouped = pairs.groupingSets([[*keys, "category"], [*keys]], *keys, "category")
    return grouped.agg(*error_aggregates(label_col, prediction_col)).fillna(
        "All", "category"
    )


def band_confusion(
    df: DataFrame, label_col: str, prediction_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted severity bands for each group."""
    banded = _filter_valid_pairs(df, label_col, prediction_col).withColumns(
        {
            "actual_band": bands.category(col(label_col)),
            "predicted_band": bands.category(col(prediction_col)),
        }
    )
    counts = aggregate(
        banded, [*keys, "actual_band", "predicted_band"], {"row_count": "count(*)"}
    )
    actual_band_total = F.sum("row_count").over(
        Window.partitionBy(*keys, "actual_band")
    )
    return counts.withColumn("share_of_actual", col("row_count") / actual_band_total)


def residual_histogram(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    keys: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count each group's residuals in equal-width bins between its minimum and maximum, including empty bins.

    The last bin includes its upper edge. If all residuals are equal, the range is widened by 0.5 on each side.
    """
    residuals = _filter_valid_pairs(df, label_col, prediction_col).select(
        *keys, "_residual"
    )
    padding = "if(min(_residual) = max(_residual), 0.5d, 0d)"
    ranges = aggregate(
        residuals,
        keys,
        {"_low": f"min(_residual) - {padding}", "_high": f"max(_residual) + {padding}"},
    )
    binned = join_lookup(residuals, ranges, keys).withColumn(
        "bin_no",
        expr(
            f"int(least(floor(try_divide({bins} * (_residual - _low), _high - _low)), {bins - 1}))"
        ),
    )
    counts = aggregate(
        binned, [*keys, "_low", "_high", "bin_no"], {"row_count": "count(*)"}
    )
    per_group = aggregate(
        counts,
        [*keys, "_low", "_high"],
        {"_counts": "map_from_entries(collect_list(struct(bin_no, row_count)))"},
    )
    return per_group.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        *keys,
        "bin_no",
        expr(f"_low + (_high - _low) * bin_no / {bins}").alias("lower_edge"),
        expr(f"_low + (_high - _low) * (bin_no + 1) / {bins}").alias("upper_edge"),
        expr("coalesce(_counts[bin_no], 0)").alias("row_count"),
    )


def residual_quantiles(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    keys: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute approximate residual percentiles per group. They share one sketch, so the estimates are monotonic."""
    quantiles = percentile_approx(
        "_residual", [pct / 100 for pct in percentiles], SKETCH_ACCURACY
    )
    pairs = _filter_valid_pairs(df, label_col, prediction_col)
    per_group = pairs.groupBy(*keys).agg(
        count("*").alias("pair_count"), quantiles.alias("_values")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "_values")).alias(
        "pct", "residual_estimate"
    )
    return per_group.select(*keys, "pair_count", by_percentile).select(
        *keys, "pct", "pair_count", "residual_estimate"
    )


def _filter_valid_pairs(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    return df.withColumn("_residual", residual(label_col, prediction_col)).filter(
        col("_residual").isNotNull()
    )
