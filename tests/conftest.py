import os
from pathlib import Path

import pytest

from tests import made_up
from tests.compare import explain_plan
from yearling.operators import grouping
from yearling.session import get_spark


@pytest.fixture(scope="session")
def spark():
    session = get_spark(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.crossJoin.enabled": "false",
            # The +05:45 offset exposes any date or hour that is not computed in UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Record the query plan of every DataFrame collected, counted or written during the test."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(action):
        def wrapper(self, *args, **kwargs):
            plans.append(explain_plan(self))
            return action(self, *args, **kwargs)

        return wrapper

    for name in ("collect", "count", "toArrow", "toLocalIterator"):
        monkeypatch.setattr(df_class, name, record_plan(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(record_plan(df_class.write.fget)))
    return plans


@pytest.fixture
def many_pieces(configure, monkeypatch):
    """Simulate large inputs: shrink batches and salt buckets, and disable partition coalescing."""
    monkeypatch.setattr(grouping, "LANE_ROWS", 6)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.odd_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def train_only_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("train"), made_up.tables_with_splits("train")
    )


@pytest.fixture(scope="session")
def holdout_only_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("held"), made_up.tables_with_splits("val", "test")
    )


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)
