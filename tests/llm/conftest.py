import pytest

from tests.llm.samples import write_edge_case_corpus


@pytest.fixture(scope="session")
def usual_corpus(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))
