import os
from uuid import uuid4

import pytest

from adrank.session import build_session
from adrank.sources.database import Database
from tests.hostile import write_empty_tables
from tests.support import data_dir, settings

# Comma-separated subdirectories of TEST_DATA_DIR used for end-to-end query tests.
SCALES = os.environ.get("TEST_SCALES", "sf0.01").split(",")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn1g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("adrank-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    write_empty_tables(directory)
    return str(directory)


@pytest.fixture
def derby(spark):
    """Return an in-memory Derby database embedded in the test JVM."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return Database(f"jdbc:derby:memory:test_{uuid4().hex};create=true")


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as for large inputs."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _folder(request):
    fixture_names = {"hostile": "hostile_data", "empty": "empty_dir"}
    name = request.param
    return (
        request.getfixturevalue(fixture_names[name])
        if name in fixture_names
        else data_dir(name)
    )


@pytest.fixture(params=[*SCALES, "hostile"])
def filled_data(request):
    return _folder(request)


@pytest.fixture(params=[*SCALES, "hostile", "empty"])
def any_data(request):
    return _folder(request)
