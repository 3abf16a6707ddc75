"""Tests for parsing file IDs from the names of staged uploads."""

import pytest

from hazeline.queries.storage import staged_file_id
from hazeline.session import create_small_dataframe


@pytest.mark.parametrize("name", ["{0:016x}_{1}.csv", "{1}.csv"])
def test_staged_file_id_ignores_directory_and_avoids_regex(spark, name):
    file_ids = [-(2**63), -7, 0, 2**63 - 1]
    paths = [
        (f"file:/drop_1.csv/v2.0_3/{name.format(file_id + 2**63, file_id)}",)
        for file_id in file_ids
    ]
    assert [
        row.file_id
        for row in create_small_dataframe(spark, paths, "file string")
        .select(staged_file_id())
        .collect()
    ] == file_ids
    assert "regexp" not in str(staged_file_id())
