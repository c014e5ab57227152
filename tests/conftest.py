import os
from functools import partial

import pytest

from dewline.session import build_session
from dewline.sources import topics
from tests import awkward_data
from tests.builders import write_tables
from tests.kafka_stand_in import register_fake_kafka

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny query plans; these settings reduce their startup overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:ReservedCodeCacheSize=512m -Xms4g -Djdk.lang.Process.launchMechanism=vfork"
        ),
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    # Without its native library, Hadoop spawns a process for every file, including checksum files.
    hadoop_fs = session._jvm.org.apache.hadoop.fs.FileSystem
    hadoop_fs.getLocal(session._jsc.hadoopConfiguration()).setWriteChecksum(False)
    return session


def get_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), types=[])


@pytest.fixture
def data_dir(request):
    """Return the directory of the dataset named by the test's parameter."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a factory that writes the given rows as input tables in a temporary folder."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def kafka(spark, tmp_path_factory, monkeypatch):
    """Return a factory that creates Kafka topics by name on a fake broker."""
    monkeypatch.setattr(topics, "KAFKA_FORMAT", register_fake_kafka(spark))
    return partial(topics.KafkaTopic, str(tmp_path_factory.mktemp("broker")))


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small inputs still span multiple tasks."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
