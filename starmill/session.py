"""SparkSession creation and default tuning configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect run time and resource usage; job results are the same without them.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Coalesce small partitions of cached plans too, so that a small batch does not run thousands of tasks.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Above the default of 128 groups, sketch aggregation falls back to sorting all of a task's rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Prevent long-running streams from filling the shared directory with unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Without this, an AvailableNow run on a watched directory stops after replaying the batch a crash left uncommitted.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
    # Cap file listing parallelism; partition discovery otherwise runs one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # No job's output waits on a watermark, so state eviction can be deferred to the next non-empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Digest state grows over a stream's lifetime. The default state store would keep all of it on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A load uses several hundred generated classes; the default cache size of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``conf`` overrides the defaults; ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("starmill").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the runtime-modifiable defaults to an existing session.

    Settings that are already configured on the session are left unchanged.
    """
    unset_keys = [
        key
        for key in DEFAULT_SPARK_CONF
        if spark.conf.isModifiable(key) and spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, DEFAULT_SPARK_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
