import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS

_TABLES = ("documents", "labels", "pages", "embeddings")

# Fake credentials, for testing only.
_SECRETS = (
    f'é AKIA{"X" * 16} token = "{"ab" * 20}" secret: short ftp://user:made-up@host'
)


def _read_sample_table(name: str) -> pa.Table:
    return pq.read_table(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{name}.parquet"
    )


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> Path:
    """Write each sample table as three files, with edge-case texts added and one text repeated in a third of the rows."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        _SECRETS,
        *["the very same line\nand the very same second line"] * 100,
    ]
    extra_rows = {
        "documents": [
            {
                "doc_id": 10_000 + 3 * i,
                "text": text,
                "source": None if i % 2 else "src0",
            }
            for i, text in enumerate(texts)
        ],
        "pages": [
            {"page_id": 10_000 - i, "html": text} for i, text in enumerate(texts)
        ],
    }
    for name in _TABLES:
        sample = _read_sample_table(name)
        rows = pa.concat_tables(
            [sample, pa.Table.from_pylist(extra_rows.get(name, []), sample.schema)]
        )
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return folder


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in _TABLES:
        pq.write_table(_read_sample_table(name).slice(0, 0), folder / f"{name}.parquet")
    return folder


@pytest.fixture(scope="session")
def documents(corpus_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    }


@pytest.fixture
def run_on_corpus(spark, corpus_dir, empty_corpus_dir):
    """Run a query and collect its rows. Also check that it returns the same schema and no rows on empty tables."""

    def run_query(query):
        result = query(spark, str(corpus_dir))
        empty_input_result = query(spark, str(empty_corpus_dir))
        assert empty_input_result.dtypes == result.dtypes
        assert empty_input_result.collect() == []
        return result.collect()

    return run_query
