"""Partition sizing that keeps task size fixed and scales the number of tasks with the input."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

MEGABYTE = 2**20

# Approximate compressed shuffle size of one document line, including its header columns.
_SHUFFLED_ROW_BYTES = 40
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)


def in_bytes(size: str) -> int:
    """Parse a Spark size string such as ``64m`` or ``10485760b`` into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


@contextmanager
def small_tasks(largest_input: DataFrame, megabytes: int = 8) -> Iterator[None]:
    """Temporarily configure the session to target about ``megabytes`` of compressed data per task.

    Narrow rows grow to over ten times their compressed size during sorts, joins and aggregations, so Spark's default
    partition sizes are too large. The shuffle partition count scales with the row count of ``largest_input``, which
    should be cheap to count. Unlike with ``repartition``, AQE still coalesces small partitions and splits skewed ones.
    Session settings that already give smaller partitions are kept, and all settings are restored on exit.
    """
    conf = largest_input.sparkSession.conf
    target_bytes = megabytes * MEGABYTE
    num_partitions = math.ceil(
        largest_input.count() * _SHUFFLED_ROW_BYTES / target_bytes
    )
    original = {
        name: conf.get(name, None)
        for name in (*_PARTITION_SIZE_KEYS, _INITIAL_PARTITIONS_KEY)
    }
    overrides = {
        name: target_bytes
        for name in _PARTITION_SIZE_KEYS
        if original[name] is None or in_bytes(original[name]) > target_bytes
    }
    if num_partitions > int(
        original[_INITIAL_PARTITIONS_KEY] or conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS_KEY] = num_partitions
    for name, value in overrides.items():
        conf.set(name, str(value))
    try:
        yield
    finally:
        for name in overrides:
            # If a setting is now unset, its saved value came from another thread's context, which has since exited.
            if original[name] is None or conf.get(name, None) is None:
                conf.unset(name)
            else:
                conf.set(name, original[name])
