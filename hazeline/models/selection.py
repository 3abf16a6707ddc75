"""Model selection: compare regressors on a single split and tune the booster with cross-validation."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial, reduce
from itertools import product
from statistics import fmean
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hazeline.models.adaboost import fit_adaboost
from hazeline.models.boosting import UNTUNED_PARAMS, BoostingParams, fit_together
from hazeline.models.diagnostics import error_curves
from hazeline.models.linear import fit_linear
from hazeline.models.mllib import (
    fit_decision_tree,
    fit_gradient_boosting,
    fit_random_forest,
    with_shared_vectors,
)
from hazeline.models.symmetric_trees import SymmetricTrees
from hazeline.operators.metrics import error_summary
from hazeline.operators.splitting import with_folds
from hazeline.session import map_concurrently, create_small_dataframe

log = logging.getLogger(__name__)


class Regressor(Protocol):
    """A fitted model."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""


Learner = Callable[[DataFrame, Sequence[str], str], Regressor]

# None of these needs feature scaling: trees only compare values, and the linear fit standardises features internally.
LEARNERS: dict[str, Learner] = {
    "linear_regression": fit_linear,
    "decision_tree": fit_decision_tree,
    "random_forest": fit_random_forest,
    "adaboost_r2": fit_adaboost,
    "gradient_boosting": fit_gradient_boosting,
    "boosting_high_rate": partial(fit_gradient_boosting, depth=6, learning_rate=0.3),
    "boosting_default": UNTUNED_PARAMS.fit,
}

# Learners that take their features as a single vector column.
VECTOR_LEARNERS = {
    name: learner for name, learner in LEARNERS.items() if name != "boosting_default"
}

# Hyperparameter grid for the production booster: depths, tree counts and learning rates.
GRID = tuple(
    BoostingParams(*values)
    for values in product(
        (4, 5, 6, 7, 8, 9), (100, 150, 200, 250, 300), (0.01, 0.05, 0.1)
    )
)


def fit_all(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    learners: Mapping[str, Learner] = LEARNERS,
) -> dict[str, Regressor]:
    """Fit the named learners concurrently on one shared copy of the data."""
    shared_df = with_shared_vectors(df, features, label)
    models = map_concurrently(
        df.sparkSession,
        lambda learner: learner(shared_df, features, label),
        learners.values(),
    )
    return dict(zip(learners, models))


def evaluate(
    models: Mapping[str, Regressor], splits: Mapping[str, DataFrame], label: str
) -> DataFrame:
    """Compute error metrics for every model on every data split, keyed by ``model`` and ``split_name``."""
    summaries = [
        error_summary(model.transform(df), label).withColumns(
            {"model": lit(name), "split_name": lit(split)}
        )
        for name, model in models.items()
        for split, df in splits.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


@dataclass(frozen=True)
class GridSearchResult:
    """The mean cross-validated R2 of each parameter set, the best parameters, and their model refitted on all rows."""

    mean_r2: dict[BoostingParams, float]
    best: BoostingParams
    model: SymmetricTrees

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per parameter set, numbered in search order."""
        rows = [
            (setting_no, *astuple(params), score, params == self.best)
            for setting_no, (params, score) in enumerate(self.mean_r2.items(), 1)
        ]
        schema = "setting_no int, tree_depth int, tree_count int, learning_rate double, mean_r2 double, is_best boolean"
        return create_small_dataframe(spark, rows, schema)


def grid_search(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    row_id: str,
    grid: Sequence[BoostingParams] = GRID,
    num_folds: int = 3,
) -> GridSearchResult:
    """Cross-validate each parameter set on contiguous folds and refit the best, breaking ties by grid order.

    A model with fewer trees is a prefix of one with more, so only the largest model for each depth and learning rate is
    fitted, then scored at each tree count. All fits in a fold share their passes over the data, and folds run
    concurrently.
    """
    if df.count() < 2 * num_folds:
        raise ValueError(
            f"{num_folds} folds need at least {2 * num_folds} rows to be scored"
        )
    max_tree_params = list(
        {
            (params.tree_depth, params.learning_rate): params for params in sorted(grid)
        }.values()
    )
    folds_df = with_folds(df, row_id, num_folds)

    def score_fold(fold: int) -> dict[BoostingParams, float]:
        is_held_out = col("fold_no") == fold
        models = fit_together(
            max_tree_params, folds_df.filter(~is_held_out), features, label
        )
        curves_df = error_curves(models, folds_df.filter(is_held_out), label)
        scores_df = curves_df.filter(
            col("tree_count").isin({params.tree_count for params in grid})
        )
        return {
            replace(max_tree_params[row.model_no], tree_count=row.tree_count): row.r2
            for row in scores_df.collect()
        }

    fold_scores = map_concurrently(df.sparkSession, score_fold, range(1, num_folds + 1))
    mean_r2 = {
        params: fmean(scores[params] for scores in fold_scores) for params in grid
    }
    best_params = max(mean_r2, key=mean_r2.get)
    log.info("best setting: %s, mean R2 %.4f", best_params, mean_r2[best_params])
    return GridSearchResult(mean_r2, best_params, best_params.fit(df, features, label))
