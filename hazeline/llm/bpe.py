"""Byte-level BPE as a tree reduction over the monoid of encodings.

Joining two encodings gives the encoding of their concatenated bytes. The join is associative, so a pre-token is encoded
by recursively halving it down to single bytes and joining the results.

A join re-encodes only a window around the boundary. This relies on an invariant: a token sequence is the encoding of
its bytes if and only if every adjacent pair is unchanged when re-encoded in isolation. It holds because the first merge
to cross a token boundary in the sequence would also cross it in that pair alone. So once the window forms a stable pair
with the token on each side, nothing outside it can change. Until then, the window doubles on the unstable side.
"""

import heapq
import struct
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.llm.batches import BoundedCache, map_values, cache_per_worker
from hazeline.llm.corpus import ID_ONLY, KeepColumns, valid_utf8_text
from hazeline.llm.vocabulary import CHUNK_PATTERN, make_pretokenizer, read_ranks

Tokens = tuple[int, ...]

_PACKED_ID = "<u4"
_IDS_PER_LEAF = 2_048


class ByteBpe:
    """DataFrame tokeniser that uses the rank file at ``path``. Broadcasts only the vocabulary and needs no shuffle."""

    def __init__(self, spark: SparkSession, path: str | Path):
        self._coder = cache_per_worker(spark, read_ranks(path), TreeCoder)

    def encode(
        self, docs: DataFrame, packed: bool = False, keep: KeepColumns = ID_ONLY
    ) -> DataFrame:
        """Encode each full text as ``token_ids``: an array or, if ``packed``, little-endian unsigned 32-bit integers.

        No special tokens are used. Null or empty text produces no ids, duplicate rows get the same ids, and empty
        input produces empty output.
        """
        get_coder = self._coder

        def make_encoder() -> Callable[[str], bytes | np.ndarray]:
            encode = get_coder().encode
            return (
                encode
                if packed
                else lambda text: np.frombuffer(encode(text), _PACKED_ID).astype(
                    np.int32
                )
            )

        return map_values(
            docs,
            valid_utf8_text(),
            keep,
            f"token_ids {'binary' if packed else 'array<int>'}",
            make_encoder,
        )

    def decode(self, df: DataFrame, keep: KeepColumns = ID_ONLY) -> DataFrame:
        """Decode array or packed ``token_ids`` to ``decoded`` bytes. Null gives empty bytes; unknown ids raise."""
        get_coder = self._coder
        return map_values(
            df, col("token_ids"), keep, "decoded binary", lambda: get_coder().decode
        )

    def round_trip(self, docs: DataFrame, keep: KeepColumns = ID_ONLY) -> DataFrame:
        """Return packed ``token_ids`` and their ``decoded`` bytes, using one Python worker per task instead of two."""
        get_coder = self._coder

        def make_round_trip_func() -> Callable[[str], tuple[bytes, bytes]]:
            encode = get_coder().encode
            decode = get_coder().decode
            return lambda text: (ids := encode(text), decode(ids))

        return map_values(
            docs,
            valid_utf8_text(),
            keep,
            "token_ids binary, decoded binary",
            make_round_trip_func,
        )


class TreeCoder:
    """Executor-side BPE encoder and decoder. Caches the encodings of chunks, halves and boundary windows."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.spellings = {rank: token for token, rank in ranks.items()}
        self.by_rank = pa.array(
            map(self.spellings.get, range(max(self.spellings) + 1)), pa.binary()
        )
        self.pieces = make_pretokenizer()
        self.chunks = BoundedCache(self._encode_chunk, megabytes=64)
        self.halves = BoundedCache(self._reduce, megabytes=16)
        self.windows = BoundedCache(self._re_encode, megabytes=32)

    def encode(self, text: str) -> bytes:
        """Encode text as packed ids. Merges never cross pre-token boundaries, so the results are concatenated."""
        return b"".join(map(self.chunks.__getitem__, CHUNK_PATTERN.findall(text)))

    def decode(self, ids: bytes | list[int] | None) -> bytes:
        unpacked = (
            np.frombuffer(ids, _PACKED_ID) if isinstance(ids, bytes) else ids or []
        )
        return self._concatenate(pa.array(unpacked, pa.uint32()))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not (left and right):
            return left + right
        window_cache = self.windows
        left_size = 1
        right_size = 1
        while True:
            prefix = left[:-left_size]
            window = window_cache[left[-left_size:] + right[:right_size]]
            suffix = right[right_size:]
            if prefix and window_cache[pair := (prefix[-1], window[0])] != pair:
                left_size *= 2
            elif suffix and window_cache[pair := (window[-1], suffix[0])] != pair:
                right_size *= 2
            else:
                return prefix + window + suffix

    def _concatenate(self, ids: pa.Array) -> bytes:
        """Concatenate the bytes of the given tokens using a binary tree reduction."""
        if len(ids) > _IDS_PER_LEAF:
            return self._concatenate(ids[: len(ids) // 2]) + self._concatenate(
                ids[len(ids) // 2 :]
            )
        tokens = self.by_rank.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        _, offsets, data = tokens.buffers()
        return data[: np.frombuffer(offsets, np.int32)[len(tokens)]].to_pybytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        pretokens = self.pieces(chunk)
        if len(pretokens) > 1:
            return b"".join(map(self.chunks.__getitem__, pretokens))
        data = chunk.encode()
        ids = (self.ranks[data],) if data in self.ranks else self._reduce(data)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) == 1:
            return (self.ranks[data],)
        middle = len(data) // 2
        return self.join(self.halves[data[:middle]], self.halves[data[middle:]])

    def _re_encode(self, window: Tokens) -> Tokens:
        """Re-encode a window from its bytes by repeatedly merging the lowest-rank adjacent pair, leftmost on ties."""
        data = b"".join(map(self.spellings.get, window))
        get_rank = self.ranks.get
        size = len(data)
        end_by_start = list(range(1, size + 2))
        start_by_end = list(range(-1, size))
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        merge_heap = sorted(pair for pair in pairs if pair[0] is not None)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            boundary = end_by_start[start]
            if not boundary or end_by_start[boundary] != end:
                continue
            end_by_start[start], end_by_start[boundary], start_by_end[end] = (
                end,
                0,
                start,
            )
            for pair_start, pair_end in (
                (start_by_end[start], end),
                (start, end_by_start[end]),
            ):
                if (
                    pair_start >= 0
                    and pair_end <= size
                    and (rank := get_rank(data[pair_start:pair_end])) is not None
                ):
                    heapq.heappush(merge_heap, (rank, pair_start, pair_end))
        return tuple(
            get_rank(data[start:end])
            for start, end in enumerate(end_by_start[:size])
            if end
        )
