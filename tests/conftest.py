"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from musterbook.sources.workspace import Workspace
from tests import samples
from tests.comparing import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the session in a time zone with DST to catch time-zone-dependent results."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # By default, task counts update so infrequently that ``lost_shuffles`` misses short stages.
        .config("spark.ui.liveUpdate.period", "0")
        .getOrCreate()
    )


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def lost_shuffles(spark, no_broadcast):
    """Unregister all shuffle output partway through each stage that reads a shuffle.

    This simulates the loss of every executor. Yields the IDs of the affected stages.
    """
    sc = spark.sparkContext
    affected_stage_ids = set()
    stop_event = Event()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    executor_id = sc.getConf().get("spark.executor.id")
    num_partitions = 4 * sc.defaultParallelism

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            for stage in filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            ):
                in_progress = (
                    stage.numTasks >= num_partitions and stage.numCompletedTasks > 0
                )
                if in_progress and stage.stageId not in affected_stage_ids:
                    affected_stage_ids.add(stage.stageId)
                    map_output_tracker.removeOutputsOnExecutor(executor_id)

    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    injector_thread = Thread(target=inject_shuffle_loss)
    with session_settings(spark, settings):
        injector_thread.start()
        yield affected_stage_ids
        stop_event.set()
        injector_thread.join()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return samples.write_dataset(
        tmp_path_factory.mktemp("awkward"), samples.generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return samples.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["typical_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
