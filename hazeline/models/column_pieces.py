"""Read a numeric DataFrame once and checkpoint it as columnar chunks for the multiple passes that binning requires.

Serializing a row from Spark to Python costs far more than binning it. Each chunk stores many thousands of rows in a
single binary value, so rereading it is very cheap.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from hazeline.functions.arrays import group_by_min_rows
from hazeline.models.tree_arrays import as_matrix
from hazeline.operators.columns import aggregate
from hazeline.session import run_concurrently
from hazeline.workspace import delete_checkpoint, materialize

_SCHEMA = "size bigint, least array<double>, greatest array<double>, numbers binary"
_PIECE_CELLS = 1_000_000


class ColumnChunks:
    """A checkpoint of matrices with one array row per column, deleted when the ``with`` block exits.

    ``to_matrix`` converts a batch's Arrow columns to such a matrix. Pass ``width`` if its number of array rows differs
    from the DataFrame's column count. ``least`` and ``greatest`` hold each column's minimum and maximum, or NaN if all
    its values are missing.
    """

    def __init__(
        self,
        df: DataFrame,
        to_matrix: Callable[[list[pa.Array]], np.ndarray] = as_matrix,
        width: int | None = None,
    ):
        rows_per_chunk = _PIECE_CELLS // (width or len(df.columns))

        def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in group_by_min_rows(batches, rows_per_chunk):
                matrix = np.hstack([to_matrix(batch.columns) for batch in group])
                ranges = {
                    "least": _as_list(np.fmin.reduce(matrix, 1)),
                    "greatest": _as_list(np.fmax.reduce(matrix, 1)),
                }
                yield pa.record_batch(
                    {"size": [matrix.shape[1]], **ranges, "numbers": [matrix.tobytes()]}
                )

        self._pieces = materialize(df.mapInArrow(build_chunks, _SCHEMA))
        bounds_df = self._pieces.selectExpr("posexplode(arrays_zip(least, greatest))")
        partition_sizes, ranges = run_concurrently(
            df.sparkSession,
            self._pieces.groupBy(spark_partition_id()).sum("size").collect,
            aggregate(
                bounds_df,
                ["pos"],
                {"least": "min(col.least)", "greatest": "max(col.greatest)"},
            ).collect,
        )
        *offsets, self.row_count = accumulate(
            (size for _, size in sorted(partition_sizes)), initial=0
        )
        self._firsts = dict(
            zip(sorted(partition_id for partition_id, _ in partition_sizes), offsets)
        )
        _, self.least, self.greatest = (
            np.array(list(map(list, sorted(ranges))), float).reshape(-1, 3).T
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        delete_checkpoint(self._pieces)

    def map(
        self, func: Callable[[np.ndarray, int], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each chunk, passing its matrix and the global offset of its first row."""
        partition_offsets = self._firsts

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row_offset = partition_offsets.get(TaskContext.get().partitionId())
            for batch in batches:
                for size, payload in zip(batch["size"].to_pylist(), batch["numbers"]):
                    yield from func(
                        np.frombuffer(payload.as_buffer(), np.float64).reshape(
                            -1, size
                        ),
                        row_offset,
                    )
                    row_offset += size

        return self._pieces.mapInArrow(map_partition, schema)


def _as_list(numbers: np.ndarray) -> pa.ListArray:
    """Wrap the values in a single-row Arrow list array, converting NaN to null."""
    return pa.ListArray.from_arrays(
        [0, len(numbers)], pa.array(numbers, from_pandas=True)
    )
