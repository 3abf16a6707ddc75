"""Document table reader and column expressions shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from hazeline.workspace import resolve_hadoop_path

KeepColumns = Sequence[Column | str]
ID_ONLY: KeepColumns = ("doc_id",)

# A word is a sequence of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/documents.parquet``, repartitioning if it is too small to give every core an input split."""
    location = f"{data_dir}/documents.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(location)
    file_system, path = resolve_hadoop_path(spark, location)
    is_small = (
        file_system.getContentSummary(path).getLength() < num_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(num_cores) if is_small else docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def valid_utf8_text() -> Column:
    """Replace invalid UTF-8 sequences in the text with the replacement character so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def text_hash() -> Column:
    """Return a ``text_hash`` column that distinguishes different texts with the same id."""
    return xxhash64(text_bytes()).alias("text_hash")


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_as_struct() -> Column:
    """Pack all columns into a ``document`` struct so that they pass through an operator without name collisions."""
    return struct("*").alias("document")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(array(value), body)[0]
