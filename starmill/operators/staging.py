"""Checkpointing, staging and caching of intermediate results. All stored results tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_staging_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="starmill-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the staging directory."""
    return f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the staging directory, truncating its lineage."""
    get_staging_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame,
    *aggregates: str,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, list[Any]]:
    """Materialize a DataFrame with ``keep`` and return it with SQL aggregates observed in the same pass."""
    observation = Observation()
    metric_exprs = {
        f"value_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    materialized = keep(
        rows.observe(
            observation,
            *[F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()],
        )
    )
    metrics = observation.get
    return materialized, [metrics[name] for name in metric_exprs]


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use instead of :func:`materialize` for the smaller side of a join.

    Spark can only estimate the size of a computed DataFrame, but knows the size of files. A staged table within
    the session's broadcast threshold is broadcast, avoiding a shuffle of the other side; a larger one is shuffled.
    """
    return _write_and_read(rows, new_staging_path(rows.sparkSession, "stage"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`stage` for a job's intermediate tables, which are deleted on exit.

    Within the context, Spark also removes each step's shuffle files once its table is written, so a multi-step job
    only needs enough local disk for its largest step. Results needed after exit must use :func:`stage` instead.
    """
    scratch_dir = new_staging_path(spark, "scratch")
    original_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield lambda rows: _write_and_read(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_cleanup)
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_for_parallelism(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to full parallelism ahead of a compute-heavy step with a small input.

    Spark sizes partitions by bytes and would otherwise run such a step in very few tasks.
    """
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(shuffle_partitions, default_parallelism), *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across several outputs, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def split(
    rows: DataFrame,
    condition: Column,
    columns_if: Iterable[str],
    columns_else: Iterable[str],
) -> Iterator[list[DataFrame]]:
    """Yield the rows that match ``condition`` and the rest, each with its own columns, computing the input once.

    Each side is cached as a single struct, which is much cheaper than compressing every column separately.
    """
    branches = {
        "met": when(condition, struct(*columns_if)),
        "other": when(condition, None).otherwise(struct(*columns_else)),
    }
    with cached(
        rows.select(*[branch.alias(name) for name, branch in branches.items()])
    ) as cached_df:
        yield [
            cached_df.filter(col(name).isNotNull()).select(f"{name}.*")
            for name in branches
        ]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
