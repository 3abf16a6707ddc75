"""Retrain the model and compare its predictions with those of the deployed model."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazeline.functions import bands
from hazeline.models.boosting import PRODUCTION_PARAMS, BoostingParams
from hazeline.models.predictor import Predictor
from hazeline.models.symmetric_trees import SymmetricTrees
from hazeline.operators.forms import project_fields
from hazeline.operators.metrics import error_summary
from hazeline.plans.scoring import parse_forms, predict_readable
from hazeline.plans.stages import stage
from hazeline.plans.training import run_training
from hazeline.schema import LABEL, POLLUTANT_COLUMNS, SOURCE_NAMES
from hazeline.sources.csv_tables import SplitFolders, read_split
from hazeline.workspace import escape_glob

log = logging.getLogger(__name__)


def run_retraining(
    splits: SplitFolders,
    requests: DataFrame,
    old_trees: DataFrame,
    model_path: str,
    results_path: str,
    boosting_params: BoostingParams = PRODUCTION_PARAMS,
) -> DataFrame:
    """Train and save a new model, then score each request with the old trees and with the reloaded new model.

    Splits and requests may use the source column names, which ``bad_field`` also reports. Both models receive the
    same imputed features. ``band_shift`` is the new severity band minus the old one, so positive means more severe.
    The results are written to a new Parquet table.
    """
    spark = requests.sparkSession
    with stage("read requests"):
        project_fields(requests, POLLUTANT_COLUMNS)
    training_result = run_training(spark, *splits, model_path, boosting_params)
    with stage("load models"):
        new_model = Predictor.load(spark, model_path)
        old_model = replace(
            new_model,
            trees=SymmetricTrees.from_table(old_trees, list(new_model.medians)),
            encoders=(),
        )
        old_r2 = error_summary(
            old_model.transform(read_split(spark, splits.test)), LABEL
        ).first()["r2"]
    with stage("score"):
        forms = parse_forms(requests, new_model)
        scored = predict_readable(
            predict_readable(forms, old_model, "old_prediction"),
            new_model,
            "new_prediction",
        )
        old_prediction = col("old_prediction")
        new_prediction = col("new_prediction")
        results = scored.replace(SOURCE_NAMES, subset=["bad_field"]).select(
            "request_id",
            "bad_field",
            old_prediction,
            bands.category(old_prediction).alias("old_category"),
            new_prediction,
            bands.category(new_prediction).alias("new_category"),
            (
                bands.band_number(new_prediction) - bands.band_number(old_prediction)
            ).alias("band_shift"),
            lit(old_r2).cast("double").alias("old_test_r2"),
            lit(training_result.test_r2).cast("double").alias("new_test_r2"),
        )
        results.write.parquet(results_path)
    saved_results = spark.read.schema(results.schema).parquet(escape_glob(results_path))
    for transition in (
        saved_results.groupBy("old_category", "new_category").count().collect()
    ):
        log.info("%s before and %s now: %d requests", *transition)
    return saved_results
