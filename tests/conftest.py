"""Shared fixtures for the Spark session and source data folders."""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from starmill.operators import sizing
from starmill.session import build_session
from starmill.sources.tables import Sources
from starmill.warehouse.store import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # On inputs this small, compiling code takes longer than running it.
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    java_options = (
        f"{jit_options} -Dderby.system.home={tmp_path_factory.mktemp('derby')}"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.wholeStage": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def scattered(configure) -> None:
    """Disable AQE partition coalescing so that small inputs span many partitions, as large inputs do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def most_tasks(
    spark: SparkSession, configure, monkeypatch
) -> Callable[[Callable[[], object], int], int]:
    """Return a function that runs a job with ``sizing.MEGABYTE`` patched and reports its maximum tasks per stage."""
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    sc = spark.sparkContext

    def probe_stage_id() -> int:
        return (
            sc.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .collect()[0]
        )

    def measure_max_tasks(job: Callable[[], object], bytes_per_megabyte: int) -> int:
        monkeypatch.setattr(sizing, "MEGABYTE", bytes_per_megabyte)
        first_stage_id = probe_stage_id()
        job()
        stages = map(
            sc.statusTracker().getStageInfo, range(first_stage_id, probe_stage_id())
        )
        return max(stage.numTasks for stage in stages if stage)

    return measure_max_tasks


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_sources(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture
def shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Sources]:
    """Return a factory for the small sample shop's sources, with optional per-table row overrides."""

    def create_sources(**overrides: list[tuple]) -> Sources:
        return Sources(
            spark,
            samples.write_sources(
                tmp_path_factory.mktemp("shop"), {**samples.SHOP, **overrides}
            ),
        )

    return create_sources


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))
