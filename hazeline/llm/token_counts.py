"""Exact BPE token counts for every prefix of a text, computed by dynamic programming.

The encoding of a prefix is the encoding of a shorter prefix plus one token, so it is enough to track the last token of
every prefix: the count is one more than the count where that token starts. Each new byte starts as its own token and
merges with its left neighbour for as long as a merge rule applies. That neighbour is always a suffix of the preceding
prefix's last token, which is already known. The text itself is never encoded.

Counts are stored as one array per row, which column expressions query for truncation and token budgets.
"""

import json
import math
import operator
import re
import struct
from array import array
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import compress
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    least,
    lit,
    nullif,
    reverse,
    size,
    transform,
    when,
)

from hazeline.llm.batches import BoundedCache, map_values, cache_per_worker
from hazeline.llm.corpus import ID_ONLY, KeepColumns, valid_utf8_text
from hazeline.llm.vocabulary import (
    CHUNK_PATTERN,
    LEADING_SPACE_PATTERN,
    make_pretokenizer,
)

# DP table: the last token and the token count for each byte prefix of a piece, starting with the empty prefix.
Table = tuple[tuple[int | None, ...], tuple[int, ...]]

# Many pieces share a prefix, so the tables for their leading bytes are cached.
_OPENING_BYTES = 7
_STARTS_CHARACTER = bytes(byte not in range(0x80, 0xC0) for byte in range(256))


def count_prefix_tokens(
    docs: DataFrame, path: str | Path, keep: KeepColumns = ID_ONLY
) -> DataFrame:
    """Compute each row's ``prefix_tokens`` using the byte-level BPE tokenizer in the JSON file at ``path``.

    Element ``n`` is the token count of the text's first ``n`` code points. A special token in the text counts as one
    token, and no special tokens are added. A null or empty text gives ``[0]``, duplicate rows get the same counts, and
    empty input returns an empty DataFrame. Only the merge rules are broadcast; no rows are shuffled.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, read_merges(path), lambda merges: PrefixTokenCounter(*merges)
    )
    return map_values(
        docs,
        valid_utf8_text(),
        keep,
        "prefix_tokens array<int>",
        lambda: get_counter().count,
    )


def total_tokens(prefix_tokens: Column) -> Column:
    return element_at(prefix_tokens, -1)


def truncated_token_count(prefix_tokens: Column, max_code_points: Column) -> Column:
    """Return the token count of the text truncated to at most ``max_code_points`` code points."""
    return get(prefix_tokens, least(max_code_points, size(prefix_tokens) - 1))


def longest_prefix_within_budget(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic: a longer prefix can have fewer tokens. This therefore finds the last count within the
    budget instead of stopping at the first count that exceeds it.
    """
    fits_reversed = transform(reverse(prefix_tokens), lambda count: count <= budget)
    pos_from_end = when(total_tokens(prefix_tokens) <= budget, 1).otherwise(
        array_position(fits_reversed, True)
    )
    return size(prefix_tokens) - nullif(pos_from_end, lit(0))


def read_merges(path: str | Path) -> tuple[dict[int, tuple[int, int]], list[str]]:
    """Read a tokenizer's merge rules, as ``{token_id: (left_id, right_id)}``, and its special token strings.

    Merged tokens get ids from 256 upwards in merge order, so a lower id means a higher merge priority.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")

    # The file stores printable Latin-1 bytes as is and maps the other bytes, in order, to characters from U+0100.
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    token_to_id = {
        chr(0x100 + unprintable.index(byte) if byte in unprintable else byte): byte
        for byte in range(256)
    }
    merges = {}
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left + right in token_to_id
            or left not in token_to_id
            or right not in token_to_id
        ):
            raise ValueError(
                f"{path} must make each token once, from tokens made before it"
            )
        merges[len(token_to_id)] = token_to_id[left], token_to_id[right]
        token_to_id[left + right] = len(token_to_id)
    return merges, [token["content"] for token in added_tokens]


class PrefixTokenCounter:
    """Executor-side prefix token counter. Caches each chunk's deltas: the change in token count at each code point."""

    def __init__(
        self, merges: Mapping[int, tuple[int, int]], special_tokens: Sequence[str]
    ):
        self.parts = merges
        self.merged = {pair: token for token, pair in merges.items()}
        self.lengths = [1] * 256
        for left, right in merges.values():
            self.lengths.append(self.lengths[left] + self.lengths[right])
        self.special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self.pieces = make_pretokenizer()
        self.steps = BoundedCache(self._steps_of_chunk, megabytes=96)
        self.openings = BoundedCache(
            partial(self._extended, ((None,), (0,))), megabytes=16
        )
        self.absorbed = BoundedCache(self._absorb, megabytes=24)

    def count(self, text: str) -> np.ndarray:
        """Return the token count of every prefix, starting with the empty prefix."""
        counts, start = [np.zeros(1, np.int32)], 0
        for match in self.special.finditer(text):
            # An incomplete special token is counted as ordinary text.
            ordinary_counts = counts[-1][-1] + self._count_ordinary(
                text[start : match.end() - 1]
            )
            counts += [
                ordinary_counts[1:],
                ordinary_counts[[match.start() - start]] + 1,
            ]
            start = match.end()
        return np.concatenate(
            [*counts, counts[-1][-1] + self._count_ordinary(text[start:])[1:]]
        )

    def _count_ordinary(self, text: str) -> np.ndarray:
        deltas = b"".join(
            [bytes(4), *map(self.steps.__getitem__, CHUNK_PATTERN.findall(text))]
        )
        return np.frombuffer(deltas, np.int32).cumsum(dtype=np.int32)

    def _steps_of_chunk(self, chunk: str) -> bytes:
        pieces = self.pieces(chunk)
        if len(pieces) == 1:
            return self._steps_of_piece(chunk)
        deltas = b"".join(map(self.steps.__getitem__, pieces))
        leading_space = LEADING_SPACE_PATTERN.match(chunk)[0]
        if len(leading_space) < 2:
            return deltas
        # A whitespace run is a single piece until the next word starts; only then is its last character split off.
        chunk_deltas = array("i", deltas)
        space_deltas = array("i", self.steps[leading_space])
        chunk_deltas[len(leading_space)] += sum(
            chunk_deltas[: len(leading_space)]
        ) - sum(space_deltas)
        return (space_deltas + chunk_deltas[len(leading_space) :]).tobytes()

    def _steps_of_piece(self, piece: str) -> bytes:
        data = piece.encode()
        _, counts = self._extended(
            self.openings[data[:_OPENING_BYTES]], data[_OPENING_BYTES:]
        )
        if len(data) > len(piece):
            counts = (*compress(counts, data.translate(_STARTS_CHARACTER)), counts[-1])
        return struct.pack(f"{len(piece)}i", *map(operator.sub, counts[1:], counts))

    def _extended(self, table: Table, suffix: bytes) -> Table:
        """Return the DP table extended with the bytes of ``suffix``."""
        last_tokens, counts = map(list, table)
        merge_cache, lengths = self.absorbed, self.lengths
        for end, token in enumerate(suffix, len(last_tokens)):
            start = end - 1
            while start and (merged_token := merge_cache[last_tokens[start], token]):
                token = merged_token
                start = end - lengths[merged_token]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return tuple(last_tokens), tuple(counts)

    def _absorb(self, pair: tuple[int, int]) -> int | None:
        """Return the token from the earliest merge of a suffix of the left token with the right token, or None.

        A suffix can only merge before the rule that merges it into its parent token applies.
        """
        (suffix, right), parent, earliest_merge = pair, math.inf, None
        while True:
            if (token := self.merged.get((suffix, right), math.inf)) < parent:
                earliest_merge = token
            if suffix not in self.parts:
                return earliest_merge
            parent, suffix = suffix, self.parts[suffix][1]
