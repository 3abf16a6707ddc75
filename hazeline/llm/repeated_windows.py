"""Find a candidate source for each word window that may duplicate one in an earlier document.

There are about as many windows as words, too many to shuffle as rows. Tasks hash them in blocks, deduplicate each block
locally, and shuffle the result as one compressed payload per hash bucket. Even a hot window shared by a third of the
corpus therefore reaches its bucket only once per block. If there are more buckets than one block can fill, the step is
repeated with finer-grained buckets.

Windows with the same 64-bit hash are treated as equal. The results are only candidates: texts are compared downstream.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length
from xxhash import xxh3_64_intdigest

from hazeline import settings
from hazeline.llm.batches import split_batches
from hazeline.llm.corpus import text_bytes

# Candidates are aggregated into tiles of this many windows, which bounds the length of each passage to compare.
TILE_WINDOWS = 256

# Maximum number of buckets that one block is split into.
FAN_OUT = settings.PositiveIntSetting("spark.hazeline.windowFanOut", 16_384)

_TEXT_BYTES_PER_BUCKET = 4 * 1024 * 1024
_BUCKETS_PER_PARTITION = 4
_BLOCK_WINDOWS = 1 << 20
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15

# Each window is a matrix column of (hash, doc_id, position). A link appends the source's doc_id and position.
_WINDOW_ROWS, _LINK_ROWS = 3, 5
_SHUFFLE_SCHEMA = "bucket long, windows binary, links binary"
_LINKS_SCHEMA = "doc_id long, position long, source_id long, source_position long"

Block = tuple[np.ndarray, np.ndarray]
BlockReader = Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]


def find_candidate_sources(docs: DataFrame, window_words: int) -> DataFrame:
    """Return candidate matches where a document's windows ``first`` to ``last`` may duplicate windows of a source.

    The source document has the smaller id, and its range is ``source_first`` to ``source_last``. The two ranges fall
    within ``tile`` and ``source_tile`` respectively. Rows with a null id are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text")).dropna()
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    num_partitions = settings.shuffle_partitions(spark)
    num_buckets = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET),
        _BUCKETS_PER_PARTITION * num_partitions,
    )
    num_levels = math.ceil(math.log(num_buckets, max(FAN_OUT.of(spark), 2)))
    fan_out = math.ceil(num_buckets ** (1 / num_levels))

    df = texts
    read_blocks = partial(_iter_hashed_blocks, window_words=window_words)
    for level in range(1, num_levels + 1):
        payloads_df = df.mapInArrow(
            partial(_route_to_buckets, read_blocks, fan_out**level), _SHUFFLE_SCHEMA
        )
        shuffled_df = payloads_df.repartitionById(
            num_partitions, (col("bucket") % num_partitions).cast("int")
        )
        df = shuffled_df.sortWithinPartitions("bucket")
        read_blocks = _iter_shuffled_blocks

    tile_cols = [
        expr(f"{prefix}position div {TILE_WINDOWS} as {prefix}tile")
        for prefix in ("", "source_")
    ]
    links_by_tile = df.mapInArrow(_emit_final_links, _LINKS_SCHEMA).groupBy(
        "doc_id", "source_id", *tile_cols
    )
    return links_by_tile.agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.min("source_position").alias("source_first"),
        F.max("source_position").alias("source_last"),
    )


def _iter_hashed_blocks(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[Block]:
    buffer, empty_links = [], np.zeros((_LINK_ROWS, 0), np.int64)
    for batch in split_batches(batches):
        buffer.append(_hash_windows(batch, window_words))
        if sum(chunk.shape[1] for chunk in buffer) >= _BLOCK_WINDOWS:
            windows, buffer = np.hstack(buffer), []
            yield windows, empty_links
    if buffer:
        yield np.hstack(buffer), empty_links


def _hash_windows(batch: pa.RecordBatch, window_words: int) -> np.ndarray:
    hashes_by_doc = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in batch["text"].to_pylist()
    ]
    word_counts = np.array([len(word_hashes) for word_hashes in hashes_by_doc])
    word_hashes = np.concatenate([*hashes_by_doc, np.zeros(window_words, np.uint64)])
    window_hashes = np.zeros(word_counts.sum(), np.uint64)
    for offset in range(window_words):
        window_hashes ^= window_hashes >> 29
        window_hashes *= _ODD_MULTIPLIER
        window_hashes += word_hashes[offset : offset + len(window_hashes)]
    positions = np.arange(len(window_hashes)) - np.repeat(
        word_counts.cumsum() - word_counts, word_counts
    )
    windows = np.stack(
        [
            window_hashes.view(np.int64),
            np.repeat(batch["doc_id"].to_numpy(), word_counts),
            positions,
        ]
    )
    return windows.compress(
        positions <= np.repeat(word_counts - window_words, word_counts), axis=1
    )


def _iter_shuffled_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    rows = (
        row
        for batch in split_batches(batches)
        for row in zip(*batch.to_pydict().values())
    )
    for _, bucket_rows in groupby(rows, lambda row: row[0]):
        _, windows, links = zip(*bucket_rows)
        yield _unpack_matrix(windows, _WINDOW_ROWS), _unpack_matrix(links, _LINK_ROWS)


def _deduplicate_windows(windows: np.ndarray, links: np.ndarray) -> Block:
    """Keep each hash's windows from its earliest document, sorted by hash, and link later duplicates to one of them."""
    windows = windows.take(windows[0].argsort(kind="stable"), axis=1)
    hashes, doc_ids, _ = windows
    is_group_start = np.ones(len(hashes), bool)
    is_group_start[1:] = hashes[1:] != hashes[:-1]
    group_starts = np.flatnonzero(is_group_start)
    group_ids = is_group_start.cumsum() - 1
    is_duplicate = doc_ids > np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    source_indices = np.maximum.reduceat(
        np.arange(len(hashes)) * ~is_duplicate, group_starts
    )[group_ids[is_duplicate]]
    new_links = np.vstack(
        [
            windows.compress(is_duplicate, axis=1),
            windows[1:].take(source_indices, axis=1),
        ]
    )
    return windows.compress(~is_duplicate & ~_is_inner(windows), axis=1), np.hstack(
        [links, new_links]
    )


def _is_inner(windows: np.ndarray) -> np.ndarray:
    """Flag windows that lie between two duplicates in the same tile, whose candidate range already covers them."""
    hashes, doc_ids, positions = windows
    continues_run = (
        np.diff(hashes) | np.diff(doc_ids) | np.diff(positions // TILE_WINDOWS) == 0
    ) & (np.diff(positions) >= 0)
    is_inner = np.zeros(len(hashes), bool)
    is_inner[1:-1] = continues_run[:-1] & continues_run[1:]
    return is_inner


def _route_to_buckets(
    read_blocks: BlockReader, num_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        windows, links = _deduplicate_windows(*block)
        links = links.take(links[0].argsort(), axis=1)
        window_buckets, link_buckets = (
            (((matrix[0] >> 32) + 2**31) * num_buckets) >> 32
            for matrix in (windows, links)
        )
        bucket_ids = np.unique(window_buckets)
        if len(bucket_ids):
            window_payloads = map(
                _pack_matrix,
                np.hsplit(windows, window_buckets.searchsorted(bucket_ids[1:])),
            )
            link_payloads = map(
                _pack_matrix,
                np.hsplit(links, link_buckets.searchsorted(bucket_ids[1:])),
            )
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "windows": list(window_payloads),
                    "links": list(link_payloads),
                }
            )


def _emit_final_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_shuffled_blocks(batches):
        _, links = _deduplicate_windows(*block)
        yield pa.record_batch(
            list(links[1:]), ["doc_id", "position", "source_id", "source_position"]
        )


def _pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix as its column count plus zstd data, split into byte planes so constant bytes compress well."""
    if not matrix.size:
        return b""
    byte_planes = np.ascontiguousarray(matrix.T, "<i8").view(np.uint8).T.tobytes()
    return matrix.shape[1].to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack_matrix(payloads: Iterable[bytes], num_rows: int) -> np.ndarray:
    byte_planes = [np.zeros((8 * num_rows, 0), np.uint8)]
    for payload in filter(None, payloads):
        data = pa.decompress(
            payload[4:],
            8 * num_rows * int.from_bytes(payload[:4]),
            "zstd",
            asbytes=True,
        )
        byte_planes.append(np.frombuffer(data, np.uint8).reshape(8 * num_rows, -1))
    return (
        np.ascontiguousarray(np.vstack([plane.T for plane in byte_planes]))
        .view("<i8")
        .T.copy()
    )
