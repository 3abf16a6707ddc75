"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated first, so exact duplicates add no search cost.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number
from xxhash import xxh64_intdigest

from hazeline.llm.anchors import find_spanning_edges
from hazeline.llm.batches import map_values
from hazeline.llm.components import connected_components
from hazeline.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    text_bytes,
    text_hash,
    row_as_struct,
)
from hazeline.operators.joins import join_lookup
from hazeline.workspace import materialize, stored

SHINGLE_WORDS = 4
DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_STEP = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters are lowercased. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(width)])
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), ">u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0), signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DISTANCE,
    keep: KeepColumns = ID_ONLY,
) -> DataFrame:
    """Return each row's ``fingerprint``, ``component`` and ``component_id``. ``keep`` must include ``doc_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component`` is the smallest fingerprint in
    the connected component and ``component_id`` its smallest id, or null if all its ids are null. Null and empty texts
    have fingerprint zero and are matched like any other text. Duplicate rows get the same result, and empty input
    returns an empty DataFrame.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    fingerprint_fn = partial(fingerprint, shingle_words=shingle_words)
    fingerprinted = stored(
        map_values(docs, text_bytes(), keep, "fingerprint long", lambda: fingerprint_fn)
    )
    nodes = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("size")
    )
    nodes = materialize(nodes)
    components = connected_components(find_spanning_edges(nodes, max_distance))

    # Only duplicated or connected fingerprints need a label; every other row is a singleton component.
    roots = components.selectExpr(
        "stack(2, node, root, root, root) as (fingerprint, root)"
    ).distinct()
    duplicates = join_lookup(nodes, roots, ["fingerprint"]).filter(
        "size > 1 or root is not null"
    )
    members = materialize(
        duplicates.select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
    )
    labels = join_lookup(
        members,
        members.groupBy("root").agg(F.min("first_id").alias("root_id")),
        ["root"],
    )
    labelled = join_lookup(fingerprinted, labels.drop("first_id"), ["fingerprint"])
    return labelled.withColumns(
        {
            "component": coalesce("root", "fingerprint"),
            "component_id": coalesce("root_id", "doc_id"),
        }
    ).drop("root", "root_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all its columns.

    Exactly one row is kept even if that id is duplicated or null; ties are broken by the smallest text hash.
    """
    key_cols = ["doc_id", text_hash()]
    labelled = find_near_duplicates(docs, shingle_words, max_distance, key_cols)
    candidates = labelled.filter("doc_id <=> component_id").groupBy(
        "component", "doc_id"
    )
    survivors = candidates.agg(
        F.min("text_hash").alias("text_hash"), (count("*") > 1).alias("tied")
    ).drop("component")
    survivors = materialize(survivors)
    deduped = join_lookup(
        docs.select(*key_cols, row_as_struct()),
        survivors.drop("tied"),
        ["doc_id", "text_hash"],
        "semi",
    )
    if not survivors.filter("tied").isEmpty():
        row_num = row_number().over(
            Window.partitionBy("doc_id", "text_hash").orderBy(
                col("document").cast("string")
            )
        )
        deduped = deduped.withColumn("place", row_num).filter("place = 1")
    return deduped.select("document.*")
