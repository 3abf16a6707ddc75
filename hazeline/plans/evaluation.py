"""Model evaluation on labelled data."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sqrt,
    when,
)

from hazeline.functions.bands import band_number
from hazeline.functions.numbers import null_if_nan
from hazeline.models.boosting import PRODUCTION_PARAMS, BoostingParams
from hazeline.models.predictor import Predictor
from hazeline.models.selection import Regressor
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.median_fill import fill_with_values
from hazeline.operators.metrics import error_summary, residual
from hazeline.operators.panel import resolve_null_entities
from hazeline.operators.splitting import exact_split
from hazeline.schema import LABEL, POLLUTANT_COLUMNS, NUMERIC_COLUMNS
from hazeline.session import map_concurrently, create_small_dataframe
from hazeline.workspace import materialize, stored

log = logging.getLogger(__name__)


def score_holdout(
    model: Regressor, df: DataFrame, passthrough_cols: list[str], label_col: str = LABEL
) -> DataFrame:
    """Return each holdout row's label, ``prediction`` and ``residual``, along with the overall ``test_r2``."""
    scored = materialize(
        model.transform(df).select(*passthrough_cols, label_col, "prediction")
    )
    test_r2 = lit(error_summary(scored, label_col).first()["r2"]).cast("double")
    return scored.withColumns(
        {"test_r2": test_r2, "residual": residual(label_col, "prediction")}
    )


def errors_by_label_origin(readings: DataFrame, model: Regressor) -> DataFrame:
    """Compute error metrics on the cleaned readings per ``label_origin``: observed, interpolated or median."""
    cleaned = clean_readings(
        readings.withColumn("_observed", null_if_nan(LABEL).isNotNull())
    )
    origin = (
        when(col("_observed"), "observed")
        .when(col(LABEL).isNull(), "median")
        .otherwise("interpolated")
    )
    imputed_df = fill_with_values(
        cleaned.interpolated.withColumn("label_origin", origin), cleaned.medians
    )
    return error_summary(
        model.transform(imputed_df.dropna(subset=NUMERIC_COLUMNS)),
        LABEL,
        keys=["label_origin"],
    )


def evaluate_blank_fields(
    predictor: Predictor, df: DataFrame, scenarios: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Measure how predictions on labelled rows change when each scenario's features are masked and median-imputed.

    ``mean_abs_shift``, ``milder_rows`` and ``harsher_rows`` are relative to the baseline predictions on the unmasked
    rows. All scenarios are scored in a single pass.
    """
    baseline = predictor.transform(df).withColumnRenamed("prediction", "complete")
    scenario_rows = baseline.withColumn("blanked", explode(lit(list(scenarios))))
    scenarios_by_feature = {
        name: [scenario for scenario, features in scenarios.items() if name in features]
        for name in predictor.medians
    }
    masked_cols = {
        name: when(~col("blanked").isin(scenario_names), col(name))
        for name, scenario_names in scenarios_by_feature.items()
    }
    prediction = col("prediction")
    band_shift = band_number(col("prediction")) - band_number(col("complete"))
    metrics = (
        predictor.transform(scenario_rows.withColumns(masked_cols))
        .groupBy("blanked")
        .agg(
            count("*").alias("row_count"),
            sqrt(avg(residual(LABEL, "prediction") ** 2)).alias("rmse"),
            avg(F.abs(prediction - col("complete"))).alias("mean_abs_shift"),
            count_if(band_shift < 0).alias("milder_rows"),
            count_if(band_shift > 0).alias("harsher_rows"),
        )
    )
    all_scenarios = create_small_dataframe(
        df.sparkSession, zip(scenarios), "blanked string"
    ).join(metrics, "blanked", "left")
    return all_scenarios.fillna(0, ["row_count", "milder_rows", "harsher_rows"])


def measure_split_leakage(
    readings: DataFrame, boosting_params: BoostingParams = PRODUCTION_PARAMS
) -> DataFrame:
    """Compare models fitted on data cleaned before the 80/20 split (``pooled``) and cleaned per split (``separate``).

    Returns each reading with its separately cleaned values, pooled label, both predictions, and both models' R2 over
    all test rows and over those with an observed label. ``r2_gain`` is pooled minus separate R2 over all test rows.
    """
    spark = readings.sparkSession
    flag_cols = {
        "_is_test": col("split_name") == "test",
        "label_observed": null_if_nan(LABEL).isNotNull(),
    }
    df = (
        exact_split(resolve_null_entities(readings, "city"), "reading_id")
        .withColumns(flag_cols)
        .drop("split_name")
    )
    datasets = [df, df.filter("not _is_test"), df.filter("_is_test")]
    pooled_df, train_df, test_df = map_concurrently(
        spark,
        lambda dataset: clean_readings(dataset, null_entity="keep").rows,
        datasets,
    )

    def fit_and_evaluate(
        cleaned: DataFrame,
    ) -> tuple[DataFrame, float | None, float | None]:
        scored = stored(
            boosting_params.fit(
                cleaned.filter("not _is_test"), POLLUTANT_COLUMNS, LABEL
            ).transform(cleaned)
        )
        test_sets = (
            scored.filter(condition)
            for condition in ("_is_test", "_is_test and label_observed")
        )
        return scored, *(
            error_summary(test_set, LABEL).first()["r2"] for test_set in test_sets
        )

    (pooled_scored, separate_scored), r2, observed_r2 = zip(
        *map_concurrently(
            spark, fit_and_evaluate, [pooled_df, train_df.unionByName(test_df)]
        )
    )
    metric_names = (
        "pooled_r2",
        "separate_r2",
        "pooled_observed_r2",
        "separate_observed_r2",
        "r2_gain",
    )
    scores = dict(
        zip(metric_names, [*r2, *observed_r2, None if None in r2 else r2[0] - r2[1]])
    )
    log.info("test scores: %s", scores)
    pooled_predictions = pooled_scored.selectExpr(
        "reading_id", f"{LABEL} as pooled_{LABEL}", "prediction as pooled_prediction"
    )
    return separate_scored.join(pooled_predictions, "reading_id").select(
        "reading_id",
        expr("if(_is_test, 'test', 'train') as split_name"),
        "label_observed",
        *NUMERIC_COLUMNS,
        *pooled_predictions.columns[1:],
        col("prediction").alias("separate_prediction"),
        *[lit(score).cast("double").alias(name) for name, score in scores.items()],
    )
