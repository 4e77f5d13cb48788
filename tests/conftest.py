from __future__ import annotations

import os

import pytest

from hopspan import build_session
from hopspan.plans.sizing import LIMITS
from hopspan.schemas import EDGES_SCHEMA
from tests.support import create_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so the C1 JIT compiler is sufficient.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Share the codegen cache across sessions.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("hopspan-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def edges_of(spark):
    return lambda pairs: create_df(spark, pairs, EDGES_SCHEMA)


@pytest.fixture(scope="session")
def ids_of(spark):
    return lambda ids: create_df(spark, [(vertex,) for vertex in ids], "id bigint")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the limits so that a few hundred rows exercise the code paths used for billions."""
    monkeypatch.setattr(LIMITS, "min_task_rows", 100)
    monkeypatch.setattr(LIMITS, "max_task_rows", 100)
    monkeypatch.setattr(LIMITS, "broadcast_rows", 4)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the limits so that a few thousand edges are shuffled across several tasks."""
    monkeypatch.setattr(LIMITS, "min_task_rows", 2000)
    monkeypatch.setattr(LIMITS, "broadcast_rows", 150)


@pytest.fixture
def in_blocks(monkeypatch):
    """Lower the limits so that a few thousand edges are partitioned into blocks, with hub vertices."""
    monkeypatch.setattr(LIMITS, "large_graph_rows", 0)
    monkeypatch.setattr(LIMITS, "max_task_rows", 1000)


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request):
    """Run a test with both the small-data and the large-data strategies."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
