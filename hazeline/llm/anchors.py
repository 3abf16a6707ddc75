"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2014).

Anchors are the codewords of a covering code: every word is within the covering radius of one, its home anchor. If two
words differ by at most ``t`` bits, each is within radius plus ``t`` of the other's home anchor. Each fingerprint is
therefore replicated to all anchors within that distance, and each anchor compares its home fingerprints with all of
its replicas.

A code over all 64 bits would need thousands of replicas per fingerprint, so it is applied to blocks of bits instead.
There are enough blocks that two close fingerprints differ by at most one bit in some block, so no pair is missed.

The number of anchors is fixed, so a large corpus overloads all of them. Close fingerprints also match exactly on one of
``t + 1`` parts of the bits outside the block. An oversized anchor is therefore split by part and part value, which
takes ``t + 1`` replicas regardless of its size. Only anchors that remain oversized are split into slices, which are
compared pairwise.

The code is a lengthened Hamming code of covering radius 1. Bit ``i`` XORs ``i mod 15 + 1`` into a word's four-bit
syndrome, and the anchors are the words whose syndrome is zero.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from hazeline import settings
from hazeline.llm.components import contract_edges
from hazeline.operators.joins import null_safe_join, materialize_with_join_hint

MAX_HAMMING_DISTANCE = 7

_SYNDROME_BITS = 4
_NUM_SYNDROMES = 1 << _SYNDROME_BITS
_COVERING_RADIUS = 1
_BLOCK_DISTANCE = 1
_PAIRS_PER_STEP = 1 << 20

# A scope identifies the bits used to group an anchor's replicas: a block, or a block plus one part of the other bits.
_ANCHOR_KEYS = ["scope", "anchor"]


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned several times. Each task contracts the edges it
    finds, so a dense cluster produces about one row per member.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_HAMMING_DISTANCE} bits, not {max_distance}"
        )
    masks = _part_masks(max_distance)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, scopes, is_home, batch_fingerprints in _align_batches_to_tiles(
            batches
        ):
            edges = np.zeros((2, 0), np.uint64)
            for mask_by_scope in masks.T:
                masked_bits = batch_fingerprints & mask_by_scope[scopes]
                for close_pairs in _find_close_pairs(
                    tiles, masked_bits, is_home, batch_fingerprints, max_distance
                ):
                    edges = contract_edges(np.hstack([edges, close_pairs]))
            yield pa.record_batch(list(edges.view(np.int64)), ["one", "other"])

    tiled = (
        replicate_to_tiles(fingerprints, max_distance)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiled.mapInArrow(find_partition_edges, "one long, other long")


def replicate_to_tiles(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate fingerprints to bounded-size tiles. Each close pair shares a ``tile`` where one has ``is_home`` set."""
    blocks = _split_bit_blocks(max_distance)
    replicas = fingerprints.select(
        "fingerprint",
        inline(concat(*map(_candidate_anchors, range(len(blocks)), blocks))),
    )
    skewed_anchors = _find_skewed_anchors(replicas)
    anchors_to_split = skewed_anchors.filter(col("slices") > max_distance + 1)
    if not anchors_to_split.isEmpty():
        replicas = _split_skewed_anchors(
            replicas, anchors_to_split, _part_masks(max_distance)[: len(blocks)]
        )
        skewed_anchors = _find_skewed_anchors(replicas)
    return _assign_tiles(replicas, skewed_anchors)


def _split_bit_blocks(max_distance: int) -> list[list[int]]:
    return _split_bits(range(64), max(max_distance // (_BLOCK_DISTANCE + 1) + 1, 2))


def _part_masks(max_distance: int) -> np.ndarray:
    """Return masks that partition the bits outside each scope. Only fingerprints matching on a part need comparing."""

    def split_remaining_bits(scope_bits: list[int]) -> list[list[int]]:
        return _split_bits(set(range(64)) - set(scope_bits), max_distance + 1)

    blocks = _split_bit_blocks(max_distance)
    scopes = blocks + [
        block + part for block in blocks for part in split_remaining_bits(block)
    ]
    return np.array(
        [list(map(_bitmask, split_remaining_bits(scope))) for scope in scopes],
        np.uint64,
    )


def _split_bits(bits: Iterable[int], num_parts: int) -> list[list[int]]:
    return [part.tolist() for part in np.array_split(sorted(bits), num_parts)]


def _bitmask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _candidate_anchors(block_index: int, block: list[int]) -> Column:
    """Return the anchors near one block of the fingerprint, with the home anchor first."""
    width = len(block)
    bit_syndromes = [bit % (_NUM_SYNDROMES - 1) + 1 for bit in range(len(block))]
    word = shiftrightunsigned("fingerprint", block[0]).bitwiseAND((1 << width) - 1)
    parity_masks = [
        _bitmask([bit for bit in range(width) if bit_syndromes[bit] >> row & 1])
        for row in range(_SYNDROME_BITS)
    ]
    syndrome = sum(
        (bit_count(word.bitwiseAND(mask)) % 2) * (1 << row)
        for row, mask in enumerate(parity_masks)
    )

    flip_masks = [[] for _ in range(_NUM_SYNDROMES)]
    for num_flips in range(_COVERING_RADIUS + _BLOCK_DISTANCE + 1):
        for bits in combinations(range(width), num_flips):
            flip_masks[reduce(xor, (bit_syndromes[bit] for bit in bits), 0)].append(
                _bitmask(bits)
            )

    def build_anchor_struct(flip_mask: Column, index: Column) -> Column:
        anchor = word.bitwiseXOR(flip_mask)
        return struct(
            lit(block_index).alias("scope"),
            anchor.alias("anchor"),
            (index == 0).alias("is_home"),
        )

    return transform(
        from_json(lit(str(flip_masks)), "array<array<long>>")[syndrome],
        build_anchor_struct,
    )


def _find_skewed_anchors(replicas: DataFrame) -> DataFrame:
    """Return the anchors whose replicas need more than one slice, with the slice count in ``slices``."""
    num_slices = ceil(count("*") / settings.SLICE_ROWS.of(replicas.sparkSession)).alias(
        "slices"
    )
    return materialize_with_join_hint(
        replicas.groupBy(*_ANCHOR_KEYS).agg(num_slices).filter("slices > 1")
    )


def _split_skewed_anchors(
    replicas: DataFrame, skewed_anchors: DataFrame, masks: np.ndarray
) -> DataFrame:
    """Explode each replica of a skewed anchor into one row per part of the other bits, rekeyed by that part's value."""
    num_blocks, num_parts = masks.shape
    part = col("part")
    scope = col("scope")
    anchor = col("anchor")
    block_masks = from_json(
        lit(str(masks.view(np.int64).tolist())), "array<array<long>>"
    )[scope]
    exploded_masks = posexplode_outer(when(isnotnull("slices"), block_masks)).alias(
        "part", "mask"
    )
    sub_anchor = xxhash64(anchor, col("fingerprint").bitwiseAND(col("mask")))
    exploded = null_safe_join(replicas, skewed_anchors, _ANCHOR_KEYS).select(
        "*", exploded_masks
    )
    return exploded.select(
        "fingerprint",
        coalesce(num_blocks + scope * num_parts + part, scope).alias("scope"),
        when(part.isNull(), anchor).otherwise(sub_anchor).alias("anchor"),
        "is_home",
    )


def _assign_tiles(replicas: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Assign replicas to tiles. Skewed anchors are hashed into slices, with one ``tile`` per pair of slices."""
    num_slices = coalesce("slices", lit(1))
    sliced = null_safe_join(replicas, skewed_anchors, _ANCHOR_KEYS).withColumns(
        {
            "own": pmod(xxhash64("fingerprint"), num_slices),
            "met": explode(sequence(lit(0), num_slices - 1)),
        }
    )
    tile = xxhash64(*_ANCHOR_KEYS, least("own", "met"), greatest("own", "met"))
    return sliced.select(tile.alias("tile"), "scope", "is_home", "fingerprint")


def _align_batches_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert sorted batches to matrices (one row per column), rebatching so that no tile spans two matrices."""
    remainder = np.zeros((4, 0), np.uint64)
    for batch in batches:
        columns = [
            column.to_numpy(zero_copy_only=False).astype(np.uint64)
            for column in batch.columns
        ]
        matrix = np.hstack([remainder, np.stack(columns)])
        complete_tiles, remainder = np.hsplit(
            matrix, [(matrix[0] == matrix[0, -1]).argmax()]
        )
        yield complete_tiles
    yield remainder


def _find_close_pairs(
    tiles: np.ndarray,
    masked_bits: np.ndarray,
    is_home: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield close pairs in chunks, comparing each home row with later rows that share its tile and masked bits."""
    group_keys = (tiles ^ masked_bits) >> 1
    order = np.argsort(group_keys << 1 | 1 - is_home)
    group_keys = group_keys[order]
    fingerprints = fingerprints[order]
    home_indices = np.flatnonzero(is_home[order])
    candidate_counts = (
        group_keys.searchsorted(group_keys[home_indices], "right") - home_indices - 1
    )
    split_points = (
        np.flatnonzero(np.diff(candidate_counts.cumsum() // _PAIRS_PER_STEP)) + 1
    )
    for left_indices, counts in zip(
        np.split(home_indices, split_points), np.split(candidate_counts, split_points)
    ):
        right_indices = np.arange(counts.sum()) + np.repeat(
            left_indices + 1 - (counts.cumsum() - counts), counts
        )
        pairs = np.stack(
            [np.repeat(fingerprints[left_indices], counts), fingerprints[right_indices]]
        )
        yield pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]
