"""Fixtures for the text operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_random_text
from tests.support import read_arrow_table


@pytest.fixture(scope="session")
def documents(small_dir: str) -> pa.Table:
    """Return the smallest documents table plus edge-case texts and one very long text, added with null metadata."""
    base_table = read_arrow_table(small_dir, "documents")
    texts = [*EDGE_CASE_TEXTS, None, make_random_text(1, 200_000)]
    extra_rows = [{"doc_id": 1_000 + i, "text": text} for i, text in enumerate(texts)]
    return pa.concat_tables(
        [base_table, pa.Table.from_pylist(extra_rows, base_table.schema)]
    )


@pytest.fixture(scope="session")
def texts(documents: pa.Table) -> dict[int, str | None]:
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture(scope="session")
def corpus_dir(documents: pa.Table, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(documents, folder / "documents.parquet")
    return str(folder)
