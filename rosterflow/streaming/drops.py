"""Load file drops exactly once, as they become complete, from a stream.

Files arrive as text in an inbox, or as Parquet lines of (drop_id, file_name, arrived_at,
line_no, line) in a landing folder. A streaming query reads them in arrival order and,
per micro-batch (``foreachBatch``):

1. stores the batch's lines under ``state/lines/batch=<id>/drop_id=<drop>``,
   replacing that folder if a batch is replayed after a failure;
2. works out which drops are now complete from the deliveries seen so far;
3. loads all complete drops that are not yet in the load log together: conforms their
   extracts, writes rejected lines, archives the raw lines, merges each keyed table once
   and adds the drops to the load log.

A key that several drops hold keeps the creation time of the first and the values of the
last, as if the drops were merged one after another.

The keyed tables are Parquet tables or, with ``DropContext.database``, tables of a
database. In a database the merges and the load log are one transaction. Files are merged
first and logged last; a drop's run time is its completion time and merges are keyed, so
merging again changes nothing. Either way a stop at any point followed by a restart from
the checkpoint ends in the same state as an uninterrupted run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.operators.months import month_calendar
from rosterflow.plans import careers, pipelines, staffing
from rosterflow.plans.drops import LOAD_STAMP_FORMAT, drop_status
from rosterflow.sources.delimited import data_lines, extract_rows, layout_table, unique_lines
from rosterflow.sources.inbox import numbered_lines, read_text_inbox
from rosterflow.sources.jdbc import JdbcTarget, jdbc_scan, upsert_together
from rosterflow.sources.keyed_tables import merge_into_keyed, read_keyed
from rosterflow.sources.layouts import LAYOUTS

LINES_SCHEMA = "drop_id string, file_name string, arrived_at timestamp_ntz, line_no bigint, line string"
STORED_LINES_SCHEMA = LINES_SCHEMA + ", batch bigint"
LOG_SCHEMA = ("drop_id string, completed_at timestamp_ntz, load_order int, "
              "accepted_lines bigint, rejected_lines bigint")
DATABASE_LOG_SCHEMA = ("row_key string, drop_id string, completed_at string, accepted_lines bigint, "
                       "rejected_lines bigint, batch bigint")
EVENTS_SCHEMA = "unit_code string, idx int, d bigint, arrivals bigint, departures bigint"
LOG_TABLE = "loaded_drops"
#: Later drops win over earlier ones, and later lines over earlier ones of the same drop.
ROW_ORDER = ["completed_at", "drop_id", "line_no"]
KEPT = ("drop_id", "line_no", "arrived_at", "completed_at")
# Keyed tables a drop load merges into.
TARGET_TABLES = ("person_master", "appointment_history", "rank_history", "qualification_history",
                 "education_history", "award_history", "exit_records", "family_relations",
                 "career_timeline", "unit_master", "unit_quotas", "staffing_report")


@dataclass
class DropContext:
    """Reference data and folders an ingest run uses.

    With ``database`` the keyed tables and the load log are there; rejected lines and the
    archive are in ``warehouse`` in any case. ``key_characters`` sets how finely Parquet
    tables are split (see ``keyed_tables``).
    """
    state_dir: str
    warehouse: str
    dictionary: DataFrame
    units: DataFrame
    unit_codes: DataFrame
    calendar_first: str = "201901"
    calendar_last: str = "202606"
    database: JdbcTarget | None = None
    key_characters: int = 1
    _calendar: object = None

    def calendar(self):
        """The report calendar, prepared once per run."""
        if self._calendar is None:
            from rosterflow.operators.months import Calendar
            spark = self.units.sparkSession
            self._calendar = Calendar(month_calendar(spark, self.calendar_first, self.calendar_last))
        return self._calendar

    def table(self, name: str) -> DataFrame | None:
        """A keyed table as it is now, or None before its first load."""
        spark = self.units.sparkSession
        if self.database:
            return None if loaded_drops(spark, self).isEmpty() else jdbc_scan(spark, self.database, name)
        return read_keyed(spark, f"{self.warehouse}/{name}")

    @property
    def log_path(self) -> str:
        return f"{self.state_dir}/loaded"

    @property
    def lines_path(self) -> str:
        return f"{self.state_dir}/lines"

    @property
    def deliveries_path(self) -> str:
        return f"{self.state_dir}/deliveries"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Drops loaded so far, one row each, ranked by completion whatever the order of loading."""
    log = _read_or_none(spark, f"{state_dir}/loaded")
    if log is None:
        return spark.createDataFrame([], LOG_SCHEMA)
    rank = F.row_number().over(Window.orderBy("completed_at", "drop_id"))  # a row per drop
    return log.dropDuplicates(["drop_id"]).withColumn("load_order", rank.cast("int"))


def loaded_drops(spark: SparkSession, ctx: DropContext) -> DataFrame:
    """drop_id of every drop that is loaded, from where the load log is."""
    if not ctx.database:
        return load_log(spark, ctx.state_dir).select("drop_id")
    # An empty append creates the log before the first load.
    (spark.createDataFrame([], DATABASE_LOG_SCHEMA).write.mode("append")
     .jdbc(ctx.database.url, LOG_TABLE, properties=ctx.database.props()))
    return jdbc_scan(spark, ctx.database, LOG_TABLE).select("drop_id")


def drop_units(lines: DataFrame, ctx: DropContext, drop_ids: list[str]) -> DataFrame:
    """The unit lookup of each drop: its B01 rows, and the unit table for all other units."""
    new = extract_rows(lines, "B01.csv").select("drop_id", *pipelines.UNIT_SOURCE_COLUMNS)
    old = ctx.units.select(F.explode(F.array(*map(F.lit, drop_ids))).alias("drop_id"), *pipelines.UNIT_SOURCE_COLUMNS)
    return old.join(new.select("drop_id", "unit_code"), ["drop_id", "unit_code"], "left_anti").unionByName(new)


def drop_tables(lines: DataFrame, ctx: DropContext, units: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Conformed tables of the data lines of one or more drops, one row per key, with
    their insert-only columns. Each drop's rows use its own badges and units."""
    ext = {name: extract_rows(lines, name, KEPT) for name in LAYOUTS}
    badges = ext["badges.csv"].select("drop_id", "person_id", "badge")
    at, order, persons, created = F.col("completed_at"), ROW_ORDER, ext["A01.csv"], ["created_at"]
    return {
        "person_master": (pipelines.person_master(persons, ctx.dictionary, badges, at, order), created),
        "appointment_history": (pipelines.appointment_history(ext["A02.csv"], units, badges, at, order), created),
        "rank_history": (pipelines.rank_history(ext["A05.csv"], ctx.dictionary, badges, at, order), created),
        "qualification_history": (pipelines.qualification_history(ext["A06.csv"], badges, at, order), created),
        "education_history": (pipelines.education_history(ext["A08.csv"], badges, at, order), created),
        "award_history": (pipelines.award_history(ext["A14.csv"], badges, at, order), created),
        "exit_records": (pipelines.exit_records(ext["A30.csv"], badges, at, order), created),
        "family_relations": (pipelines.family_relations(ext["A36.csv"], ctx.dictionary, badges, at, order), created),
        "career_timeline": (careers.career_timeline(persons, badges, order_by=order[:-1]), []),
        "unit_master": (pipelines.unit_master(ext["B01.csv"], ctx.unit_codes, at, order), ["unit_name", *created]),
        "unit_quotas": (pipelines.unit_quotas(ext["B01.csv"], at, order), created),
    }


def changed_report(lines: DataFrame, ctx: DropContext, units: DataFrame) -> DataFrame:
    """Rows of the staffing report for the units that the drops' appointments touch.

    The report counts the appointments of all drops. Its events (changes per unit and
    month) are stored for each drop and summed, so loading a drop again changes nothing.
    """
    spark, path = lines.sparkSession, f"{ctx.state_dir}/report_events"
    dated = staffing.dated_appointments(extract_rows(lines, "A02.csv"), units)
    new = staffing.appointment_events(dated, ctx.calendar(), ["drop_id", "unit_code"])
    (new.repartition("drop_id").sortWithinPartitions("unit_code").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("drop_id").parquet(path))
    events = spark.read.schema(f"{EVENTS_SCHEMA}, drop_id string").parquet(path)
    drop_ids = [r[0] for r in lines.select("drop_id").distinct().collect()]
    # A list of units, which are few, reaches the scan; other units' events are not read.
    touched = [r[0] for r in events.filter(F.col("drop_id").isin(drop_ids)).select("unit_code").distinct().collect()]
    sums = [F.sum(c).alias(c) for c in ("d", "arrivals", "departures")]
    events = events.filter(F.col("unit_code").isin(touched)).groupBy("unit_code", "idx").agg(*sums)
    names = units.groupBy("unit_code").agg(F.max(F.struct("drop_id", "unit_short_name"))["unit_short_name"].alias("unit_short_name"))
    return staffing.report_rows(staffing.measures_from_events(events, ctx.calendar()), names)


def merge_tables(ctx: DropContext, tables: dict[str, tuple[DataFrame, list[str]]], log: DataFrame) -> None:
    """Merge each table once and record the drops as loaded."""
    if ctx.database:
        log = log.select(F.col("drop_id").alias("row_key"), "drop_id", F.col("completed_at").cast("string").alias("completed_at"),
                         "accepted_lines", "rejected_lines", "batch")
        upsert_together({**tables, LOG_TABLE: (log, log.columns[1:])}, ctx.database, "row_key")
        return

    def merge(item):
        table, (rows, insert_only) = item
        merge_into_keyed(rows, f"{ctx.warehouse}/{table}", "row_key", insert_only, characters=ctx.key_characters)

    # The merges are independent Spark jobs; running each from a thread of its own lets the
    # scheduler overlap them. Any failure propagates.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(merge, tables.items()))
    log.drop("batch").write.mode("append").parquet(ctx.log_path)


def load_drops(spark: SparkSession, ctx: DropContext, drops: list[tuple], raw: DataFrame | None = None, batch: int = 0) -> None:
    """Conform complete drops, write their rejects and archive, and merge them into the keyed tables.

    ``drops`` holds drop_id, completed_at and load order of each. ``raw`` defaults to the
    lines kept in the stream state.
    """
    times = F.broadcast(spark.createDataFrame([tuple(d) for d in drops], "drop_id string, completed_at timestamp_ntz, load_order int"))
    drop_ids = [d[0] for d in drops]
    if raw is None:
        raw = spark.read.schema(STORED_LINES_SCHEMA).parquet(ctx.lines_path)
    raw = raw.filter(F.col("drop_id").isin(drop_ids)).select("drop_id", "file_name", "arrived_at", "line_no", "line")
    lines = unique_lines(raw).join(times, "drop_id").persist()
    parsed = data_lines(lines.filter(F.col("file_name").isin(*LAYOUTS)))
    widths = F.broadcast(layout_table(spark))
    checked = parsed.join(widths, "file_name").withColumn("ok", F.size("fields") >= F.col("expected"))
    counts = checked.groupBy("drop_id").agg(F.sum(F.col("ok").cast("long")).alias("accepted_lines"),
                                            F.sum((~F.col("ok")).cast("long")).alias("rejected_lines"))
    # Few files a drop, however many tasks hold its lines.
    by_drop = lambda rows, path, *keys: (rows.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                                         .partitionBy(*keys).parquet(path))
    by_drop(checked.filter(~F.col("ok")).select("drop_id", "file_name", "line_no", F.size("fields").cast("int").alias("field_count"),
                                                "expected", "line"), f"{ctx.warehouse}/extract_rejects", "drop_id")
    by_drop(lines.select(F.date_format("completed_at", LOAD_STAMP_FORMAT).alias("load_stamp"), "drop_id", "file_name", "line_no",
                         "arrived_at", "line"), f"{ctx.warehouse}/archive", "load_stamp", "drop_id")
    # The unit lookup is small and feeds several joins.
    units = drop_units(parsed, ctx, drop_ids).cache()
    log = times.join(counts, "drop_id", "left").select(
        "drop_id", "completed_at", "load_order", F.coalesce("accepted_lines", F.lit(0)).alias("accepted_lines"),
        F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"), F.lit(batch).cast("long").alias("batch"))
    try:
        report = changed_report(parsed, ctx, units), ["month", "unit_code", "unit_short_name"]
        merge_tables(ctx, {**drop_tables(parsed, ctx, units), "staffing_report": report}, log)
    finally:
        units.unpersist()
        lines.unpersist()


def load_drop(spark: SparkSession, ctx: DropContext, drop_id: str, completed_at, load_order: int,
              raw: DataFrame | None = None) -> None:
    """Load one complete drop."""
    load_drops(spark, ctx, [(drop_id, completed_at, load_order)], raw)


def process_batch(ctx: DropContext, batch: DataFrame, batch_id: int) -> None:
    """One micro-batch: store its lines, then load the drops that became complete."""
    spark = batch.sparkSession
    (batch.select("drop_id", "file_name", "arrived_at", "line_no", "line")
     .hint("rebalance", "drop_id").write.mode("overwrite").partitionBy("drop_id")
     .parquet(f"{ctx.lines_path}/batch={batch_id}"))
    # Deliveries (one row per drop and file) are kept apart from the lines, so
    # completeness is worked out from a table that grows with files, not lines.
    (batch.groupBy("drop_id", "file_name").agg(F.min("arrived_at").alias("first_arrival"))
     .write.mode("overwrite").parquet(f"{ctx.deliveries_path}/batch={batch_id}"))
    arrivals = (spark.read.schema("drop_id string, file_name string, first_arrival timestamp_ntz, batch bigint")
                .parquet(ctx.deliveries_path)
                .groupBy("drop_id", "file_name").agg(F.min("first_arrival").alias("first_arrival")))
    status = drop_status(arrivals).filter("complete").select("drop_id", "completed_at")
    loaded = loaded_drops(spark, ctx)
    # One row per newly complete drop: a handful per batch.
    pending = status.join(loaded, "drop_id", "left_anti").orderBy("completed_at", "drop_id").collect()
    if pending:
        done = loaded.count()
        load_drops(spark, ctx, [(*row, done + i) for i, row in enumerate(pending, start=1)], batch=batch_id)


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of lines.

    Files count however old they are: by default the stream would skip those a
    week older than the newest one.
    """
    reader = spark.readStream.schema(LINES_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def ingest_drops(spark: SparkSession, landing: str, ctx: DropContext, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 processing_time: str = "10 seconds", text: bool = False):
    """Start the drop ingest stream; returns the running ``StreamingQuery``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query polls every ``processing_time``. With ``text`` the folder is an
    inbox of delimited text files.
    """
    read, lines = (read_text_inbox, numbered_lines) if text else (read_landing, lambda batch: batch)
    writer = (read(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, number: process_batch(ctx, lines(batch), number))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


#: Keyed tables by the name of their extract.
KEYED_TABLES = {"persons": "person_master", "appointments": "appointment_history", "ranks": "rank_history",
                "qualifications": "qualification_history", "education": "education_history", "awards": "award_history",
                "exits": "exit_records", "family": "family_relations", "units": "unit_master", "quotas": "unit_quotas"}


def loaded_keys(ctx: DropContext) -> DataFrame:
    """One row per keyed table and key: target, row_key, created_at and updated_at (null where a table has none)."""
    parts = []
    for target, name in KEYED_TABLES.items():
        rows = ctx.table(name)
        if rows is not None:
            updated = F.col("updated_at") if "updated_at" in rows.columns else F.lit(None).cast("string")
            parts.append(rows.filter("row_key IS NOT NULL").select(F.lit(target).alias("target"), "row_key", "created_at", updated.alias("updated_at")))
    if not parts:
        return ctx.units.sparkSession.createDataFrame([], "target string, row_key string, created_at string, updated_at string")
    return reduce(DataFrame.unionByName, parts)


def full_extract_load(drop_lines: DataFrame, ctx: DropContext, drop_id: str | None = None) -> DataFrame:
    """Load one complete drop (by default the first to complete) into all keyed
    tables and the report, and return the row count of every target table."""
    from rosterflow.plans.drops import complete_drops, load_order
    spark = drop_lines.sparkSession
    order = load_order(complete_drops(drop_lines))
    if drop_id is not None:
        order = order.filter(F.col("drop_id") == drop_id)
    first = order.orderBy("load_order").first()
    if first is None:
        return spark.createDataFrame([], "table string, drop_id string, rows bigint")
    raw = drop_lines.filter(F.col("drop_id") == first["drop_id"])
    load_drop(spark, ctx, first["drop_id"], first["completed_at"], 1, raw=raw)
    parts = []
    for table in TARGET_TABLES:
        snap = ctx.table(table)
        if snap is not None:
            parts.append(snap.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(table).alias("table"), F.lit(first["drop_id"]).alias("drop_id"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
