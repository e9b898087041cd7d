"""Shared fixtures: one local Spark session in UTC and the landed test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders comes from the
``TEST_DATA_DIR`` environment variable.
"""

import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from postweave.session import build_session

    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.sql.session.timeZone": "UTC",
                                   "spark.driver.memory": "4g",
                                   "spark.sql.warehouse.dir":
                                       str(tmp_path_factory.mktemp("warehouse"))})
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")
