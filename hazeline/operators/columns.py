"""Column helpers: renaming, dropping and selecting columns, and normalizing missing values."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from hazeline.functions.numbers import null_if_nan
from hazeline.functions.sql_text import quote_identifier
from hazeline.schema import RECORD_NAMES

_KINDS = {
    "numeric": lambda data_type: isinstance(data_type, NumericType),
    "non_numeric": lambda data_type: not isinstance(data_type, NumericType),
    "floating": lambda data_type: isinstance(data_type, (FloatType, DoubleType)),
    "text": lambda data_type: isinstance(data_type, StringType),
}


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the ``numeric``, ``non_numeric``, ``floating`` or ``text`` columns, in schema order."""
    if kind not in _KINDS:
        raise ValueError(f"kind must be one of {list(_KINDS)}, not {kind!r}")
    return [field.name for field in df.schema if _KINDS[kind](field.dataType)]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the given columns is missing."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"absent columns: {', '.join(missing_cols)}")


def drop_columns(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Drop columns. Missing columns raise ``ValueError`` if ``strict`` is set and are ignored otherwise."""
    if strict:
        require_columns(df, columns)
    return df.drop(*columns)


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace dots in column names with underscores, raising ``ValueError`` if the resulting names collide."""
    new_names = [name.replace(".", "_") for name in df.columns]
    duplicates = [name for name, count in Counter(new_names).items() if count > 1]
    if duplicates:
        raise ValueError(f"column names clash: {', '.join(duplicates)}")
    return df.toDF(*new_names)


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns such as ``PM2.5``, ``NO`` and ``AQI`` to their canonical names, unless those already exist."""
    new_names = [RECORD_NAMES.get(name.replace(".", "_"), name) for name in df.columns]
    return df.toDF(
        *[old if new in df.columns else new for old, new in zip(df.columns, new_names)]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {name: null_if_nan(name) for name in columns_of_kind(df, "floating")}
    )


def as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order and cast them to double."""
    return df.selectExpr(
        *[
            f"double({quote_identifier(name)}) as {quote_identifier(name)}"
            for name in columns
        ]
    )


def feature_columns(
    df: DataFrame, label_col: str, exclude_cols: Sequence[str] = ()
) -> list[str]:
    """Return all column names except ``label_col`` and ``exclude_cols``. The label column must exist."""
    require_columns(df, [label_col])
    return [
        name for name in df.columns if name != label_col and name not in exclude_cols
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL strings, which are much faster to plan than Column objects on wide tables."""
    select_exprs = {name: quote_identifier(name) for name in df.columns} | dict(
        expressions
    )
    return df.selectExpr(
        *[f"{expr} as {quote_identifier(name)}" for name, expr in select_exprs.items()]
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute named SQL aggregates grouped by ``keys``, or globally if ``keys`` is empty."""
    return df.groupBy(*keys).agg(
        *[
            F.expr(f"{expr} as {quote_identifier(name)}")
            for name, expr in agg_exprs.items()
        ]
    )


def unpivot_summaries(
    summary_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot struct columns that share a schema into rows of ``keys``, ``column_name`` and the struct fields."""
    unpivoted_df = summary_df.unpivot(
        list(keys),
        [quote_identifier(name) for name in columns],
        "column_name",
        "_summary",
    )
    return unpivoted_df.select(*keys, "column_name", "_summary.*")
