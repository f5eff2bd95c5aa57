import pytest

from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
