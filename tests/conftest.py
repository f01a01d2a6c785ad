"""Shared SparkSession fixture for the test suite."""

import contextlib

import pytest

from stayput.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a non-UTC time zone to verify that days and months are still computed in UTC.
        "spark.sql.session.timeZone": "Asia/Seoul",
        "spark.driver.memory": "4g",
    }
    # Start outside the repository so the Python workers simulate executors without this package installed.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session
