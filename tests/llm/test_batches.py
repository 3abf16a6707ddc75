"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from hazeline.llm.batches import limit_arrow_batch_size


def test_limits_batch_size_without_splitting_long_texts(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch[0].to_pylist()]]}
            )

    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "repeat('x', if(id = 50, 5000000, 100000)) as text"
    )
    with limit_arrow_batch_size(spark, megabytes=1):
        batches = [
            row.lengths
            for row in texts_df.mapInArrow(
                get_text_lengths, "lengths array<long>"
            ).collect()
        ]
    assert sorted(length for batch in batches for length in batch) == [100_000] * 99 + [
        5_000_000
    ]
    assert all(sum(batch[:-1]) < 1 << 20 for batch in batches)
