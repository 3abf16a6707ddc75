"""A fitted ensemble of symmetric (oblivious) trees, with DataFrame serialization and batch scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from hazeline.functions.sql_text import quote_identifier
from hazeline.models.tree_arrays import (
    MAX_DEPTH,
    TreeArrays,
    as_matrix,
    rank_tree_borders,
    sum_tree_outputs,
)
from hazeline.schema import TABLE_SCHEMAS
from hazeline.session import create_small_dataframe

# Every task gets a copy of the model, so its size is checked before loading. This many leaves take 128 MB.
MAX_LEAVES = 16 * 1024 * 1024


@dataclass(frozen=True, eq=False)
class SymmetricTrees:
    """A tree ensemble over the named ``features``, ordered by ``tree_ids``."""

    features: tuple[str, ...]
    arrays: TreeArrays
    tree_ids: Sequence[int]

    @classmethod
    def from_table(cls, trees_df: DataFrame, features: Sequence[str]) -> Self:
        """Load a model from ``tree_id``, ``features``, ``borders`` and ``leaves`` columns. Tree depths may differ."""
        is_valid = (
            "size(borders) = size(features) and size(leaves) = pow(2, size(features))"
        )
        tree_count, max_depth, malformed_count = trees_df.selectExpr(
            "count(*)",
            "coalesce(max(size(features)), 0)",
            f"count_if(({is_valid}) is not true)",
        ).first()
        if malformed_count:
            raise ValueError(
                f"{malformed_count} trees lack a border for each feature or a leaf for each outcome"
            )
        if max_depth > MAX_DEPTH or tree_count << max_depth > MAX_LEAVES:
            raise ValueError(
                f"{tree_count} trees of depth {max_depth} are too large to send to every task"
            )

        sorted_trees = sorted(
            trees_df.toArrow().to_pylist(), key=lambda tree: tree["tree_id"]
        )
        unknown_features = {
            name for tree in sorted_trees for name in tree["features"]
        } - set(features)
        if unknown_features:
            raise ValueError(
                f"the trees use unknown features: {sorted(unknown_features, key=str)}"
            )
        # Pad shallower trees with infinite borders. No value exceeds them, so predictions are unaffected.
        shape = (tree_count, max_depth)
        arrays = TreeArrays(
            np.zeros(shape, int),
            np.full(shape, np.inf),
            np.zeros((tree_count, 1 << max_depth)),
        )
        for i, tree in enumerate(sorted_trees):
            depth = len(tree["features"])
            arrays.columns[i, :depth] = [
                features.index(name) for name in tree["features"]
            ]
            arrays.borders[i, :depth] = tree["borders"]
            arrays.leaves[i, : 1 << depth] = tree["leaves"]
        return cls(tuple(features), arrays, [tree["tree_id"] for tree in sorted_trees])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame that ``from_table`` can load."""
        split_features = np.array(self.features)[self.arrays.columns]
        tree_rows = zip(
            self.tree_ids,
            split_features.tolist(),
            self.arrays.borders,
            self.arrays.leaves,
        )
        return create_small_dataframe(spark, tree_rows, TABLE_SCHEMAS["deployed_trees"])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` using an Arrow UDF, as thousands of comparisons are too many for expression codegen."""
        model = rank_tree_borders(self.arrays, len(self.features))

        @arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(
                sum_tree_outputs(model.ranks(as_matrix(columns)), model.trees)
            )

        input_cols = [
            expr(f"double({quote_identifier(name)})") for name in self.features
        ]
        return df.withColumn("prediction", predict(*input_cols))
