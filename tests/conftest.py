import pytest

from starshelf.sources import running
from tests.support import DATA_SETS, prepare_data_set, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session", params=DATA_SETS)
def data_dir(request, tmp_path_factory):
    return prepare_data_set(request.param, tmp_path_factory.mktemp("data"))


@pytest.fixture
def eager_folds(monkeypatch):
    """Make running tables compact small test inputs the same way as large changes."""
    monkeypatch.setattr(running, "TINY_BYTES", 0)
