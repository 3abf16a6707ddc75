"""Helpers for applying Python functions to a DataFrame column via Arrow with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.corpus import KeepColumns
from hazeline.session import temporary_conf

ArrayFunction = Callable[[pa.Array], Sequence[pa.Array]]

# Approximate memory cost of a cache entry: a fixed overhead plus a cost per element of its key.
_ENTRY_BYTES = 160
_ELEMENT_BYTES = 6


def limit_arrow_batch_size(
    spark: SparkSession, megabytes: int = 2
) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about ``megabytes``.

    A task holds several copies of its batch across the JVM and Python, all of them off-heap.
    """
    return temporary_conf(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": megabytes << 20}
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], megabytes: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``megabytes`` each. A row that exceeds the limit is yielded as its own batch."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > megabytes << 20:
            yield from split_batches(
                [batch[: batch.num_rows // 2], batch[batch.num_rows // 2 :]], megabytes
            )
        elif batch.num_rows:
            yield batch


def map_arrays(
    df: DataFrame,
    source: Column,
    keep: KeepColumns,
    schema: str,
    func_factory: Callable[[], ArrayFunction],
    megabytes: int = 1,
) -> DataFrame:
    """Return the ``keep`` columns followed by the ``schema`` columns, computed from ``source`` one batch at a time.

    Each task calls ``func_factory`` at most once to build the function to apply.
    """
    selected = df.select(*keep, source.alias("_source"))
    output_schema = StructType(
        selected.schema.fields[:-1] + StructType.fromDDL(schema).fields
    )
    column_names = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        func = None
        for batch in split_batches(batches, megabytes):
            *passthrough, values = batch.columns
            func = func or func_factory()
            yield pa.RecordBatch.from_arrays(
                [*passthrough, *func(values)], column_names
            )

    return selected.mapInArrow(map_batches, output_schema)


def map_values(
    df: DataFrame,
    source: Column,
    keep: KeepColumns,
    schema: str,
    func_factory: Callable[[], Callable],
) -> DataFrame:
    """Apply a scalar function via ``map_arrays``. It must return a tuple if ``schema`` has several columns."""
    arrow_types = to_arrow_schema(StructType.fromDDL(schema)).types

    def make_array_func() -> ArrayFunction:
        func = func_factory()

        def apply(values: pa.Array) -> list[pa.Array]:
            outputs = [func(value) for value in values.to_pylist()]
            return list(
                map(
                    pa.array,
                    zip(*outputs) if len(arrow_types) > 1 else [outputs],
                    arrow_types,
                )
            )

        return apply

    return map_arrays(df, source, keep, schema, make_array_func)


def cache_per_worker(
    spark: SparkSession, data: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast ``data`` and return a lazy getter for ``build(data)``.

    Each Python worker reuses the result, including any internal caches, across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


class BoundedCache(dict):
    """Cache of ``compute`` results, limited to about ``megabytes`` of memory.

    When full, it evicts the newer half, since the keys seen first tend to be the most frequent.
    """

    __slots__ = ("compute", "capacity", "used")

    def __init__(self, compute: Callable[[Any], Any], megabytes: int):
        super().__init__()
        self.compute = compute
        self.capacity = megabytes << 20
        self.used = 0

    def __missing__(self, key: Sized) -> Any:
        value = self.compute(key)
        if self.used > self.capacity:
            while self.used > self.capacity // 2:
                self.used -= _ENTRY_BYTES + _ELEMENT_BYTES * len(self.popitem()[0])
        self.used += _ENTRY_BYTES + _ELEMENT_BYTES * len(key)
        self[key] = value
        return value
