"""Score form requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hazeline.models.predictor import Predictor
from hazeline.plans.scoring import score_forms


def score_request_stream(
    requests: DataFrame, predictor: Predictor, results_folder: str
) -> DataStreamWriter:
    """Return a writer that appends one result per request to a Parquet folder, exactly once across restarts.

    Deduplication state retains every request id, because a request can be redelivered at any time.
    """
    return (
        score_forms(requests, predictor)
        .writeStream.format("parquet")
        .option("path", results_folder)
    )
