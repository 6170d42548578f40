import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import SCHEMAS, odd_corpus


def write_corpus(output_dir, tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet", 16
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus_folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), odd_corpus())


@pytest.fixture
def odd_texts(odd_corpus_folder, large_scale):
    return odd_corpus_folder


@pytest.fixture(scope="session")
def no_texts(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["sample", "odd_texts", "no_texts"])
def corpus(request):
    """Return a corpus directory: sample data, edge cases with large-scale plans, or empty tables."""
    return request.getfixturevalue(request.param)
