"""Report file drops that are still incomplete some time after their first file.

Every drop has its own stream state: the first arrivals of its required files and a timer
at its deadline. Nothing else is read again when a batch comes in, and a drop costs the same
however many came before it. The clock is the latest arrival seen, not the time of the run,
so a replayed or delayed stream reports the same drops.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rosterflow.sources.layouts import REQUIRED_FILES

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
REPORT_SCHEMA = "drop_id string, deadline bigint, missing array<string>, completed_at bigint"


class DropDeadline(StatefulProcessor):
    """Reports a drop at its deadline if files are missing, and once more when it is complete.

    Times are microseconds. ``out_of_order`` is by how much lines may arrive out of order;
    the stream's clock is late by as much, and timers are set earlier to make up for it.
    """

    def __init__(self, required: tuple[str, ...], wait: int, out_of_order: int):
        self.required, self.wait, self.out_of_order = required, wait, out_of_order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.drop = handle.getValueState("drop", "first bigint, timer bigint, reported boolean, completed boolean")
        self.files = handle.getMapState("files", "file_name string", "arrived bigint")

    def arrivals(self) -> dict[str, int]:
        return {key[0]: value[0] for key, value in self.files.iterator()} if self.files.exists() else {}

    def report(self, drop_id: str, first: int) -> Row | None:
        arrived, deadline = self.arrivals(), first + self.wait
        missing = sorted(f for f in self.required if arrived.get(f, deadline + 1) > deadline)
        completed = max(arrived.values()) if len(arrived) == len(self.required) else None
        return Row(drop_id=drop_id, deadline=deadline, missing=missing, completed_at=completed) if missing else None

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        first, timer, reported, completed = self.drop.get() if self.drop.exists() else (None, None, False, False)
        for row in rows:
            first = row.arrived if first is None else min(first, row.arrived)
            if row.file_name in self.required:
                known = self.files.getValue((row.file_name,))[0] if self.files.containsKey((row.file_name,)) else row.arrived
                self.files.updateValue((row.file_name,), (min(known, row.arrived),))
        due = (first + self.wait - self.out_of_order) // 1000
        if not reported and not completed and due != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(due)
            timer = due
        if reported and not completed and len(self.arrivals()) == len(self.required):
            completed = True
            yield self.report(key[0], first)
        self.drop.update((first, timer, reported, completed))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        first, timer, _, _ = self.drop.get()
        if timerValues.getCurrentWatermarkInMs() * 1000 + self.out_of_order <= first + self.wait:
            # A line at the deadline itself does not pass it.
            self.handle.registerTimer(timer + 1)
            self.drop.update((first, timer + 1, False, False))
            return
        found = self.report(key[0], first)
        self.drop.update((first, timer, found is not None, found is None or found.completed_at is not None))
        if found:
            yield found

    def close(self) -> None:
        pass


def watch_deadlines(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, hours: int = 24,
                    required: tuple[str, ...] = REQUIRED_FILES, out_of_order: timedelta = timedelta(minutes=1)):
    """Write reports of overdue drops to the folder ``out``; returns the running query.

    ``lines`` is a stream with drop_id, file_name and arrived_at. What has landed is read
    and the query stops; the next run goes on from ``checkpoint``.
    """
    late = int(out_of_order.total_seconds())
    clock = F.col("arrived_at").cast("timestamp")
    processor = DropDeadline(required, hours * 3_600_000_000, late * 1_000_000)
    reports = (lines.select("drop_id", "file_name", clock.alias("clock"), F.unix_micros(clock).alias("arrived"))
               .withWatermark("clock", f"{late} seconds").groupBy("drop_id")
               .transformWithState(processor, REPORT_SCHEMA, "Append", "EventTime"))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # the only store for this kind of state
    try:
        return (reports.writeStream.outputMode("append").format("parquet").option("path", out)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)


def overdue_drops(spark: SparkSession, out: str) -> DataFrame:
    """One row per reported drop: deadline, the files missing then, and when it became complete, if it did."""
    at = lambda c: F.timestamp_micros(c).cast("timestamp_ntz")
    return (spark.read.schema(REPORT_SCHEMA).parquet(out).groupBy("drop_id")
            .agg(F.max("deadline").alias("deadline"), F.max("missing").alias("missing"), F.max("completed_at").alias("completed_at"))
            .select("drop_id", at("deadline").alias("deadline"), "missing", at("completed_at").alias("completed_at")))
