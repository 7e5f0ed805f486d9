import os
import tempfile

import pytest

from switchyard.session import build_session


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="switchyard-wh-")
    session = build_session(
        "local[4]", "switchyard-tests",
        {"spark.sql.shuffle.partitions": "8",
         "spark.sql.warehouse.dir": warehouse,
         "spark.driver.memory": "4g",
         "spark.sql.ansi.enabled": os.environ.get("SWITCHYARD_ANSI", "true")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)
