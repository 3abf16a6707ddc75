"""Tests for keeping the latest row per key without shuffling rows whose key is unique."""

import pytest

from hazeline.operators import revisions
from hazeline.operators.revisions import latest_per_key, drop_superseded_rows
from tests.support import assert_same_rows


@pytest.mark.parametrize(("words", "most_competing"), [(1 << 20, 30), (1, 999)])
def test_deduplicates_only_candidate_duplicates(
    spark, monkeypatch, words, most_competing
):
    df = spark.range(1_000).selectExpr(
        "if(id % 100 = 50, null, id % 990) as key", "id as version"
    )
    candidate_counts = []

    def latest_per_key_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return latest_per_key(candidates_df, *args)

    monkeypatch.setattr(revisions, "_BITMAP_WORDS", words)
    monkeypatch.setattr(revisions, "latest_per_key", latest_per_key_spy)
    assert_same_rows(
        drop_superseded_rows(df, ["key"], ["version"]),
        latest_per_key(df, ["key"], ["version"]),
    )
    assert 30 <= candidate_counts[0] <= most_competing
