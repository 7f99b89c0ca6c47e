import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

import dropgate
from dropgate.operators import near_texts, records, skew
from dropgate.session import build_session
from tests.support import awkward
from tests.support.tables import write_tables

# Each example runs a Spark job over a list of cases, so use few examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    source_root = str(Path(dropgate.__file__).parent.parent)
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [source_root, os.getenv("PYTHONPATH")])
    )
    session = build_session(
        local_cores=4,
        settings={
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[4, 2]",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="class")
def everything_is_hot(spark: SparkSession) -> Iterator[None]:
    """Lower thresholds so that small inputs exercise the hot-key and large-file code paths."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SALT", 3)
        patch.setattr(skew, "TILE_SIDE", 2)
        patch.setattr(records, "RECORDS_PER_BLOCK", 4)
        patch.setattr(near_texts, "QUIET_VISITS", 3)
        yield from _override_conf(spark, overrides)


@pytest.fixture
def tiny_partitions(spark: SparkSession) -> Iterator[None]:
    """Make AQE split a few thousand rows with the same key across several tasks."""
    yield from _override_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    )


@pytest.fixture(scope="class")
def unusual_session(spark: SparkSession) -> Iterator[None]:
    """Apply non-default session settings that must not affect results."""
    overrides = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    yield from _override_conf(spark, overrides)


def _override_conf(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
