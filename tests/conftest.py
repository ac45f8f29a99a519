"""Fixtures shared by all tests."""

import pytest
from hypothesis import HealthCheck, settings

from feedlake import skew
from feedlake.plans.chain import Lake
from tests.awkward import write_edge_case_dataset
from tests.support import build_local_session

# Each example covers a whole batch of values and runs a Spark job, so a few are enough.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    return build_local_session()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path))


@pytest.fixture
def at_scale(monkeypatch):
    """Force the large-table code paths: disable broadcasts and set the skew threshold to 3 rows."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 3)


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request):
    """Run a test twice: with the default thresholds and with ``at_scale``."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
