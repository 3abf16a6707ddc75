"""Tests for binning training rows and packing them into the booster's blocks."""

import numpy as np
import pytest

from hazeline.functions.arrays import compute_bin_indices
from hazeline.models import column_pieces
from hazeline.models.boosting import BoostingParams
from hazeline.models.boosting_blocks import (
    BlockLayout,
    compute_bin_borders,
    pack_blocks,
    unpack_block,
)
from hazeline.models.column_pieces import ColumnChunks
from hazeline.session import temporary_conf


def test_fit_evaluates_training_data_once(spark):
    df = spark.range(500).selectExpr("id % 7 as x", "id % 5 as y")
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    BoostingParams(1, 1, 0.5).fit(df.mapInArrow(count_rows, df.schema), ["x"], "y")
    assert row_counter.value == 500


@pytest.mark.parametrize("count", [0, 1, 62, 254, 700])
def test_bin_index_equals_number_of_borders_exceeded(count):
    borders = np.array([-np.inf, *range(count), np.inf])
    values = np.array([np.nan, -0.0, *borders, *(borders + 0.5)])
    np.testing.assert_array_equal(
        compute_bin_indices(borders, values), (values > borders[:, None]).sum(axis=0)
    )


def test_skewed_partitions_produce_balanced_blocks_with_each_row_once(
    spark, monkeypatch
):
    monkeypatch.setattr(column_pieces, "_PIECE_CELLS", 300)
    ids_df = spark.range(0, 4_000, 1, 4).filter("id < 990 or id >= 3990")
    df = ids_df.selectExpr(
        "double(nullif(id % 10, 0)) as x", "double(null) as empty", "double(id) as y"
    )
    with temporary_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}
    ), ColumnChunks(df) as chunks:
        np.testing.assert_equal(
            [chunks.least, chunks.greatest], [[1, np.nan, 0], [9, np.nan, 3_999]]
        )
        blocks_df = pack_blocks(
            chunks,
            compute_bin_borders(chunks, 2),
            0.0,
            BlockLayout(4, 250, [[0]], 1, 1.0),
        )
        block_ids, _, bins, labels = zip(
            *unpack_block(blocks_df.toArrow().to_batches())
        )
    assert dict(
        zip(block_ids, (block_labels.size for block_labels in labels))
    ) == dict.fromkeys(range(4), 250)
    (labels,) = np.hstack(labels)
    assert sorted(labels) == [*range(990), *range(3_990, 4_000)]
    np.testing.assert_array_equal(np.hstack(bins), [labels % 10, 0 * labels])


def test_block_fragments_are_merged_into_one_region_per_lane(spark):
    with ColumnChunks(
        spark.range(0, 600_000, 1, 6).selectExpr(
            "double(id % 3) as x", "double(id) as y"
        )
    ) as chunks:
        blocks_df = pack_blocks(
            chunks, np.array([[0.0, 1.0]]), 0.0, BlockLayout(1, 600_000, [[0]], 2, 1.0)
        )
        assert sorted(blocks_df.select("lane", "size").collect()) == [
            (0, 600_000),
            (1, 600_000),
        ]
