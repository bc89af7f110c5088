import pytest

from tests.llm.corpora import EDGE_CASE_DOCS, write_documents


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Return a data directory, parametrized over the standard, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
