import os

import pytest

from farelane.schema import TRIP_FIELDS
from farelane.session import build_session
from tests.odd_data import write_edge_case_dataset
from tests.support import Dataset

# Leave room for the thousands of classes that Spark generates over a full test run.
JVM_OPTIONS = (
    "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "farelane-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # Use a time zone with daylight saving time to expose shifted wall-clock times.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small():
    return Dataset(f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def medium():
    return Dataset(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["small", "odd"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(set_conf):
    """Split even tiny inputs across many tasks to simulate a large dataset."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.files.maxPartitionBytes", "2048")
    set_conf("spark.sql.files.openCostInBytes", "1")


@pytest.fixture
def grouped_records(spark, monkeypatch):
    """Record the input row count of each ``groupBy`` whose keys include all trip fields."""
    dataframe_class = type(spark.range(0))
    row_counts = []
    original_group_by = dataframe_class.groupBy

    def counting_group_by(df, *keys):
        if {key for key in keys if isinstance(key, str)} >= set(TRIP_FIELDS):
            row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_class, "groupBy", counting_group_by)
    return row_counts
