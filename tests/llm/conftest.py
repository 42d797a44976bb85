import pytest

from tests.llm.corpora import read_table_rows


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return the sample documents as (doc_id, text) tuples."""
    return read_table_rows(sample_dir, "documents", "doc_id", "text")
