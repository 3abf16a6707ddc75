"""Feature preprocessing: numeric scaling and categorical encoding with a fit/transform interface.

Fitted categories are kept in DataFrames and applied with joins. MLlib's indexer would collect them all in a single
process, which limits the cardinality it can handle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import feature as ml
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    inline,
    lit,
    posexplode,
    struct,
)

from hazeline.functions.numbers import null_if_nan
from hazeline.functions.sql_text import double_literal, quote_identifier
from hazeline.operators.columns import (
    aggregate,
    columns_of_kind,
    nan_to_null,
    with_expressions,
)
from hazeline.operators.joins import null_safe_join, materialize_with_join_hint
from hazeline.operators.median_fill import fill_with_values
from hazeline.operators.medians import column_medians
from hazeline.operators.ordered import with_preceding_sums, with_row_numbers
from hazeline.workspace import materialize


@dataclass(frozen=True)
class Scaler:
    """Standardizes columns by their mean and population standard deviation (1 for columns constant at fit time)."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        if not columns:
            return cls({}, {})
        stats_template = "if(min({0}) < max({0}), array(avg({0}), stddev_pop({0})), array(coalesce(min({0}), 0d), 1d))"
        stats = aggregate(
            nan_to_null(df),
            [],
            {name: stats_template.format(quote_identifier(name)) for name in columns},
        ).first()
        return cls(
            {name: stats[name][0] for name in columns},
            {name: stats[name][1] for name in columns},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        scale_exprs = {
            name: f"({quote_identifier(name)} - {double_literal(mean)}) / {double_literal(self.deviations[name])}"
            for name, mean in self.means.items()
        }
        return with_expressions(df, scale_exprs)


@dataclass(frozen=True)
class OneHotEncoder:
    """Assigns a one-hot slot to each category seen at fit time, ordered by column and then by code point."""

    sizes: dict[str, int]
    slots: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        string_values = array(*columns).cast("array<string>")
        categories_df = materialize(
            df.select(posexplode(string_values).alias("_column", "_value"))
            .dropna()
            .distinct()
        )
        cardinalities = dict(categories_df.groupBy("_column").count().collect())
        sizes = {name: cardinalities.get(i, 0) for i, name in enumerate(columns)}
        return cls(
            sizes,
            materialize_with_join_hint(
                with_row_numbers(categories_df, ["_column", "_value"], "_slot")
            ),
        )

    @property
    def slot_count(self) -> int:
        return sum(self.sizes.values())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_slot``, the category's one-hot index, or null for a null or unseen category."""
        for i, name in enumerate(self.sizes):
            keyed_df = df.withColumns(
                {"_column": lit(i), "_value": col(name).cast("string")}
            )
            joined_df = null_safe_join(keyed_df, self.slots, ["_column", "_value"])
            df = joined_df.withColumn(f"{name}_slot", col("_slot").cast("int")).drop(
                "_column", "_value", "_slot"
            )
        return df


@dataclass(frozen=True)
class Preprocessor:
    """Median-imputes and scales numeric features, then appends one-hot encoded string features."""

    medians: dict[str, float | None]
    scaler: Scaler
    encoder: OneHotEncoder

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        features_df = df.select(*features)
        numeric_cols = columns_of_kind(features_df, "numeric")
        medians = column_medians(features_df, numeric_cols)
        scaler = Scaler.fit(fill_with_values(features_df, medians), numeric_cols)
        return cls(
            medians,
            scaler,
            OneHotEncoder.fit(features_df, columns_of_kind(features_df, "text")),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and scale numeric columns and add one-hot slots. Numeric columns with no data at fit time become 0."""
        scaled_df = self.scaler.transform(fill_with_values(df, self.medians))
        zero_exprs = {
            name: "0d" for name, median in self.medians.items() if median is None
        }
        return self.encoder.transform(with_expressions(scaled_df, zero_exprs))

    def with_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Assemble all features into a sparse MLlib vector column."""
        prepared_df = self.transform(df)
        input_cols = list(self.medians)
        slot_offset = 0
        for name, size in self.encoder.sizes.items():
            if size:
                # Map null and unseen values to an extra last index, which MLlib's encoder drops, leaving all zeros.
                index = coalesce(col(f"{name}_slot") - slot_offset, lit(size))
                metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
                indexed_df = prepared_df.withColumn("_index", index).withMetadata(
                    "_index", metadata
                )
                input_cols.append(f"_{name}_indicators")
                prepared_df = (
                    ml.OneHotEncoder(inputCol="_index", outputCol=input_cols[-1])
                    .fit(indexed_df)
                    .transform(indexed_df)
                )
                slot_offset += size
        return (
            ml.VectorAssembler(inputCols=input_cols, outputCol=output_col)
            .transform(prepared_df)
            .select(*df.columns, output_col)
        )

    def entries(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the feature vectors in long format: ``id_cols``, ``slot``, ``feature_name`` and ``feature_value``."""
        prepared_df = self.transform(df)
        entries = [
            (lit(slot), lit(name), col(name)) for slot, name in enumerate(self.medians)
        ] + [
            (
                col(f"{name}_slot") + len(self.medians),
                concat(lit(f"{name}="), name),
                lit(1.0),
            )
            for name in self.encoder.sizes
        ]
        entry_structs = [
            struct(
                slot.alias("slot"),
                name.alias("feature_name"),
                value.alias("feature_value"),
            )
            for slot, name, value in entries
        ]
        return prepared_df.select(*id_cols, inline(array(*entry_structs))).filter(
            col("slot").isNotNull()
        )


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a category as its mean training label, smoothed toward the global mean (``prior``).

    ``prior_weight`` is the smoothing strength, as a pseudo-count of rows. Null and unseen categories get the prior.
    ``totals`` has one row per category: ``category``, ``fit_rows`` and ``label_sum``.
    """

    column: str
    totals: DataFrame
    prior: float | None
    prior_weight: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, label_col: str, prior_weight: float = 0.0
    ) -> Self:
        labelled_df = df.select(
            col(column).alias("category"),
            null_if_nan(label_col).cast("double").alias("_label"),
        )
        agg_exprs = {"fit_rows": "count(*)", "label_sum": "sum(_label)"}
        totals_df = materialize_with_join_hint(
            aggregate(labelled_df.dropna(subset=["_label"]), ["category"], agg_exprs)
        )
        prior = totals_df.selectExpr("sum(label_sum) / sum(fit_rows)").first()[0]
        return cls(column, totals_df.dropna(subset=["category"]), prior, prior_weight)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the target encoding as ``<column>_code`` and the category's training row count as ``fit_rows``."""
        joined_df = null_safe_join(
            df, self.totals.withColumnRenamed("category", self.column), [self.column]
        )
        prior = lit(self.prior).cast("double")
        smoothed_mean = (col("label_sum") + prior * self.prior_weight) / (
            col("fit_rows") + self.prior_weight
        )
        return (
            joined_df.withColumn(f"{self.column}_code", coalesce(smoothed_mean, prior))
            .fillna(0, "fit_rows")
            .drop("label_sum")
        )


def ordered_target_codes(
    df: DataFrame, column: str, label_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code``, an ordered target encoding: the mean of the prior and the category's preceding labels.

    ``earlier_rows`` counts those labels. The row's own label is excluded to prevent target leakage on rare categories.
    """
    labelled_df = df.withColumn("_label", null_if_nan(label_col).cast("double"))
    prior = lit(labelled_df.agg(avg("_label")).first()[0]).cast("double")
    running_totals_df = with_preceding_sums(
        labelled_df,
        [column],
        order_cols,
        {"earlier_rows": "int(_label is not null)", "_earlier_sum": "_label"},
    )
    smoothed_mean = (col("_earlier_sum") + prior) / (col("earlier_rows") + 1)
    return running_totals_df.withColumn(f"{column}_code", smoothed_mean).drop(
        "_label", "_earlier_sum"
    )
