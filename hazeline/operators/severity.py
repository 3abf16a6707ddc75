"""Reports on air quality index (AQI) severity bands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from hazeline.functions import bands
from hazeline.operators.columns import aggregate


def count_days_per_band(
    df: DataFrame, entity_col: str, time_col: str, aqi_col: str
) -> DataFrame:
    """Count calendar days per entity and severity band, classifying each day by its mean AQI."""
    valid_df = df.dropna(subset=[time_col, aqi_col])
    # Round so that floating-point error from summation order cannot push a mean on a band boundary into the next band.
    daily_means = valid_df.groupBy(entity_col, col(time_col).cast("date")).agg(
        F.round(avg(aqi_col), 6).alias("_index")
    )
    banded = daily_means.withColumn("category", bands.category(col("_index")))
    return aggregate(banded, [entity_col, "category"], {"day_count": "count(*)"})


def audit_band_labels(df: DataFrame, label_col: str, aqi_col: str) -> DataFrame:
    """Cross-tabulate the raw published band labels against the bands derived from the AQI values."""
    banded = df.withColumn("category", bands.category(col(aqi_col)))
    counts = aggregate(banded, [label_col, "category"], {"row_count": "count(*)"})
    return counts.withColumn("agrees", col(label_col) == col("category"))
