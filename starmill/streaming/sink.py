"""Exactly-once delivery of micro-batches into a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmill.warehouse.store import ConcurrentLoadError, Draft, Warehouse

BatchHandler = Callable[[Draft, DataFrame], None]

_MAX_PUBLISH_ATTEMPTS = 5


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: BatchHandler,
    on_replay: BatchHandler | None = None,
) -> DataStreamWriter:
    """Return a writer that publishes one release per micro-batch, checkpointed in the warehouse under ``name``."""
    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.path(f"_streams/{name}")
    ).foreachBatch(
        lambda batch_df, batch_id: publish_batch(
            batch_df, batch_id, warehouse, name, on_batch, on_replay
        )
    )


def publish_batch(
    batch_df: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
    name: str,
    on_batch: BatchHandler,
    on_replay: BatchHandler | None = None,
) -> None:
    """Apply and publish one micro-batch, unless it has already been committed.

    The batch ID is committed atomically with the rows, so a batch that Spark replays after a crash is detected.
    A replay is skipped unless ``on_replay`` is given; use it when a replay may contain rows that no later batch will.
    If another job publishes first, the batch is retried on top of that release.
    """
    batch_id_key = f"stream {name}"
    for attempts_left in reversed(range(_MAX_PUBLISH_ATTEMPTS)):
        draft = warehouse.draft()
        handler = (
            on_replay if draft.marks.get(batch_id_key, -1) >= batch_id else on_batch
        )
        if handler is None:
            # Stateful operators commit their state only when their output is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        handler(draft, batch_df)
        draft.marks[batch_id_key] = max(batch_id, draft.marks.get(batch_id_key, -1))
        try:
            draft.publish()
            return
        except ConcurrentLoadError:
            if not attempts_left:
                raise
