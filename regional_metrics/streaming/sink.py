"""An idempotent ``foreachBatch`` sink that keeps stored tables current.

Each non-empty micro-batch publishes a new snapshot of its tables to a
``TableStore`` together with a ``stream_state`` table that records the last
applied epoch. Empty batches, which Structured Streaming runs only to advance
a watermark, publish nothing.
Structured Streaming may run an epoch again after a failure (``foreachBatch``
is at-least-once); an epoch at or below the recorded one is skipped, so every
batch is applied exactly once. The stream's own checkpoint records which input
files were read, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regional_metrics.plans.store import Run, TableStore

STATE = "stream_state"
STATE_SCHEMA = T.StructType([T.StructField("last_epoch", T.LongType())])


class SnapshotSink:
    """``apply(batch, epoch, current, run)`` writes the tables of a batch with
    ``run.write`` (which returns the stored copy, for later steps to read),
    given the current stored tables (``None`` before the first batch). ``keep`` holds a batch in
    memory while it is applied; large batches of which each step needs few columns are better read again."""

    def __init__(self, spark: SparkSession, store: TableStore, tables: list[str],
                 apply: Callable[[DataFrame, int, dict | None, Run], None], keep: bool = True):
        self.spark = spark
        self.store = store
        self.tables = tables
        self.apply = apply
        self.keep = keep
        self._last: int | None = None

    def last_epoch(self) -> int | None:
        if self._last is not None:
            return self._last
        run = self.store.latest_run(STATE)
        if run is None:
            return None
        row = self.store.read(STATE, run).first()
        return row[0] if row else None

    def current(self) -> dict[str, DataFrame] | None:
        run = self.store.latest_run(STATE)
        if run is None:
            return None
        return {name: self.store.read(name, run) for name in self.tables}

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        last = self.last_epoch()
        if last is not None and epoch <= last:
            return
        if self.keep:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # read once per epoch
        try:
            if batch.isEmpty():  # a batch that only advances the watermark changes nothing
                return
            run = self.store.begin()
            self.apply(batch, epoch, self.current(), run)
            run.write(STATE, self.spark.createDataFrame([(int(epoch),)], STATE_SCHEMA))
            run.commit()
        finally:
            if self.keep:
                batch.unpersist()
        self._last = int(epoch)


def run_available(stream: DataFrame, sink: SnapshotSink, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from
    the checkpoint and reads only files it has not seen."""
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
