"""Keep the monthly staffing report current as drops stream in.

The report is additive in per-(unit, month) events (headcount deltas,
arrivals, departures; see ``plans.staffing.appointment_events``). The events
of the base appointments table are computed once; each newly complete drop
adds the events of its A02 lines, stored under ``events/drop_id=<drop>`` so a
replayed batch rewrites rather than repeats them. Each micro-batch sums the
events (a table of at most units x months rows), rebuilds the report from
them and upserts only the report rows whose counts changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.months import Calendar, month_calendar
from rosterflow.plans import staffing
from rosterflow.plans.drops import drop_status
from rosterflow.sources.delimited import data_lines, extract_rows, unique_lines
from rosterflow.sources.snapshots import merge_into_snapshot, read_snapshot
from rosterflow.streaming.drops import EVENTS_SCHEMA, LINES_SCHEMA, read_landing

@dataclass
class ReportStream:
    """Inputs and folders of the streaming report."""
    appointments: DataFrame
    units: DataFrame
    state_dir: str
    report_path: str
    calendar_first: str = "201901"
    calendar_last: str = "202606"

    def calendar(self) -> Calendar:
        spark = self.appointments.sparkSession
        return Calendar(month_calendar(spark, self.calendar_first, self.calendar_last))


def _read(spark, path, schema=None):
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def process_report_batch(ctx: ReportStream, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    state = ctx.state_dir
    cal = ctx.calendar()
    (batch.groupBy("drop_id", "file_name").agg(F.min("arrived_at").alias("first_arrival"))
     .write.mode("overwrite").parquet(f"{state}/deliveries/batch={batch_id}"))
    (batch.filter(F.col("file_name") == "A02.csv").hint("rebalance", "drop_id")
     .write.mode("overwrite").partitionBy("drop_id").parquet(f"{state}/a02/batch={batch_id}"))
    if _read(spark, f"{state}/base_events") is None:
        dated = staffing.dated_appointments(ctx.appointments, ctx.units)
        staffing.appointment_events(dated, cal).write.mode("overwrite").parquet(f"{state}/base_events")
    arrivals = (spark.read.schema("drop_id string, file_name string, first_arrival timestamp_ntz, batch bigint")
                .parquet(f"{state}/deliveries")
                .groupBy("drop_id", "file_name").agg(F.min("first_arrival").alias("first_arrival")))
    complete = drop_status(arrivals).filter("complete").select("drop_id")
    applied = _read(spark, f"{state}/applied", "drop_id string")
    new = complete if applied is None else complete.join(applied, "drop_id", "left_anti")
    new_ids = [r["drop_id"] for r in new.collect()]
    if new_ids:
        a02 = _read(spark, f"{state}/a02", LINES_SCHEMA + ", batch bigint")
        lines = unique_lines(a02.filter(F.col("drop_id").isin(new_ids)).drop("batch"))
        rows = extract_rows(data_lines(lines), "A02.csv")
        dated = staffing.dated_appointments(rows, ctx.units)
        # A folder per drop, so that loading a drop again replaces its events.
        (staffing.appointment_events(dated, cal, ["drop_id", "unit_code"]).hint("rebalance", "drop_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("drop_id").parquet(f"{state}/events"))
    base = spark.read.parquet(f"{state}/base_events").select("unit_code", "idx", "d", "arrivals", "departures")
    extra = _read(spark, f"{state}/events", EVENTS_SCHEMA + ", drop_id string")
    # Events are stored for complete drops only; a replayed drop has replaced its own.
    events = base if extra is None else base.unionByName(extra.drop("drop_id"))
    events = events.groupBy("unit_code", "idx").agg(
        F.sum("d").alias("d"), F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
    report = staffing.report_rows(staffing.measures_from_events(events, cal), ctx.units)
    current = read_snapshot(spark, ctx.report_path)
    if current is None:
        changed = report
    else:
        cur = current.select("row_key", *[F.col(c).alias(f"c__{c}") for c in ("headcount", "arrivals", "departures")])
        same = (F.col("headcount").eqNullSafe(F.col("c__headcount"))
                & F.col("arrivals").eqNullSafe(F.col("c__arrivals"))
                & F.col("departures").eqNullSafe(F.col("c__departures")))
        changed = report.join(cur, "row_key", "left").filter(~same).select(*staffing.REPORT_COLUMNS)
    if current is None or not changed.isEmpty():
        merge_into_snapshot(changed, ctx.report_path, "row_key",
                            update_cols=["headcount", "arrivals", "departures"])
    if new_ids:
        spark.createDataFrame([(d,) for d in new_ids], "drop_id string").write.mode("append").parquet(
            f"{state}/applied")


def run_report_stream(spark, landing: str, ctx: ReportStream, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      processing_time: str = "10 seconds"):
    """Start the streaming report over the landing folder; returns the query."""
    writer = (read_landing(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, bid: process_report_batch(ctx, df, bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()
