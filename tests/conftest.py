import os
from pathlib import Path

import pytest

from churnsift import build_session
from churnsift.sources.scratch import CHECKPOINT_DIR_KEY
from tests import datasets
from tests.plans import record_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic tables of 2,000 customers and 50,000 transactions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with ties, boundary values, duplicates and unusual strings."""
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty input tables."""
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def valueless_dir(tmp_path_factory):
    """Tables whose historical data has no valid ages, valid amounts or churned customers."""
    return datasets.write(
        tmp_path_factory.mktemp("valueless"),
        **datasets.make_tables_without_valid_values()
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    """Ten customers and twelve transactions whose expected results can be computed by hand."""
    return datasets.write(
        tmp_path_factory.mktemp("worked"),
        raw_customers=datasets.EXAMPLE_CUSTOMERS,
        raw_transactions=datasets.EXAMPLE_TRANSACTIONS,
    )


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of a test."""
    original_options = {}

    def set_options(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable auto-broadcast and partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def like_large_tables(monkeypatch):
    """Force the large-table code paths that avoid a shuffle, regardless of table size."""
    monkeypatch.setattr("churnsift.execution.SMALL_TABLE_BYTES", -1)


@pytest.fixture
def plans(spark, monkeypatch, configure):
    """Capture all query plans the test runs, including intermediate tables and eager actions."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return record_plans(spark, monkeypatch)
