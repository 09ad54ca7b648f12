"""Keyed tables stored as versioned Parquet snapshots, and the keyed merge.

Parquet files cannot be updated in place, so a merge reads the current
version, joins it with the source on the key and writes the result as the
next version. A version counts only once it is recorded in the table's commit
log, which is appended after the data write succeeds, so a failed or lost
write never becomes visible, and the version being read is never overwritten.
Each table is meant to have one writing process at a time.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from rosterflow.operators.dedup import latest_per_key

VERSION_DIR = "version="
COMMIT_LOG = "_commits"


# Versions this process has read or committed, per table path. A table has a
# single writer, so after the first read the log need not be read again.
_KNOWN_VERSIONS: dict[str, list[int]] = {}
_KNOWN_LOCK = threading.Lock()
#: Version folders that this process wrote; only these are ever deleted.
_WRITTEN: set[str] = set()


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Version numbers of the table whose write completed, from its commit log.

    The log is a small Parquet table appended to only after a version's data
    write has succeeded, so a failed write never becomes visible.
    """
    with _KNOWN_LOCK:
        if table_path in _KNOWN_VERSIONS:
            return list(_KNOWN_VERSIONS[table_path])
    try:
        log = spark.read.parquet(f"{table_path}/{COMMIT_LOG}")
        versions = sorted(r["version"] for r in log.select("version").distinct().collect())
    except AnalysisException:
        versions = []
    if versions:
        with _KNOWN_LOCK:
            _KNOWN_VERSIONS[table_path] = versions
    return list(versions)


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest committed version, or None when the table has none."""
    versions = committed_versions(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(f"{table_path}/{VERSION_DIR}{versions[-1]:08d}")


def write_snapshot(df: DataFrame, table_path: str, versions: list[int] | None = None) -> str:
    """Write ``df`` as the next version, commit it, and return its path."""
    spark = df.sparkSession
    if versions is None:
        versions = committed_versions(spark, table_path)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table_path}/{VERSION_DIR}{nxt:08d}"
    df.write.mode("overwrite").parquet(path)
    _WRITTEN.add(path)
    (spark.createDataFrame([(nxt, path)], "version int, path string")
     .coalesce(1).write.mode("append").parquet(f"{table_path}/{COMMIT_LOG}"))
    with _KNOWN_LOCK:
        _KNOWN_VERSIONS[table_path] = sorted(set(versions) | {nxt})
    return path


def upsert(target: DataFrame | None, source: DataFrame, key: str,
           update_cols: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Keyed merge of ``source`` into ``target``.

    New keys are inserted with all their columns. A matched key takes the
    source value of every column in ``update_cols`` (default: all but the key),
    NULL included, and keeps the target value of the rest (insert-only
    columns). Target rows without a source row are kept: nothing is deleted.
    Several source rows with one key resolve to the last by ``order_by``,
    ties broken on the other columns.
    """
    columns = [c for c in source.columns if c not in (order_by or [])]
    if order_by:
        source = latest_per_key(source, key, order_by, columns)
    else:
        source = source.select(*columns)
    if target is None:
        return source
    update_cols = [c for c in (update_cols or columns) if c != key]
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in columns]).withColumn("s__present", F.lit(True))
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in columns]).withColumn("t__present", F.lit(True))
    joined = t.join(s, t[f"t__{key}"].eqNullSafe(s[f"s__{key}"]), "full_outer")
    present = F.coalesce(F.col("s__present"), F.lit(False))
    t_present = F.coalesce(F.col("t__present"), F.lit(False))
    out = []
    for c in columns:
        if c == key:
            out.append(F.when(present, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(present, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c))
        else:
            # Insert-only: keep the target's value when the key already existed.
            out.append(F.when(t_present, F.col(f"t__{c}"))
                       .otherwise(F.col(f"s__{c}")).alias(c))
    return joined.select(*out)


def merge_into_snapshot(source: DataFrame, table_path: str, key: str,
                        insert_only: list[str] | None = None,
                        update_cols: list[str] | None = None,
                        order_by: list[str] | None = None) -> DataFrame:
    """Upsert ``source`` into the snapshot table at ``table_path`` and return
    the new version as read back from storage."""
    spark = source.sparkSession
    versions = committed_versions(spark, table_path)
    target = (spark.read.parquet(f"{table_path}/{VERSION_DIR}{versions[-1]:08d}")
              if versions else None)
    cols = [c for c in source.columns if c not in (order_by or [])]
    if update_cols is None:
        update_cols = [c for c in cols if c != key and c not in (insert_only or [])]
    merged = upsert(target, source, key, update_cols, order_by)
    path = write_snapshot(merged, table_path, versions)
    return spark.read.parquet(path)


def write_versions(rows: DataFrame, table_path: str, last: int) -> None:
    """Write the versions 1 to ``last`` of a new table at once, each row stored a single time.

    A row has been in the table from version ``since`` to ``version`` and is stored with the
    latter, so the newest version's folder holds all of its rows. ``stored_versions`` puts
    older ones together.
    """
    spark = rows.sparkSession
    (rows.withColumn("version", F.format_string("%08d", "version")).hint("rebalance", "version")
     .write.partitionBy("version").parquet(table_path))
    paths = [f"{table_path}/{VERSION_DIR}{version:08d}" for version in range(1, last + 1)]
    for path in paths:  # a version whose rows all live on has a folder too
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    # The newest version can be read even if it is empty.
    spark.createDataFrame([], rows.drop("version").schema).write.mode("append").parquet(paths[-1])
    _WRITTEN.update(paths)
    (spark.createDataFrame(list(enumerate(paths, start=1)), "version int, path string")
     .coalesce(1).write.mode("append").parquet(f"{table_path}/{COMMIT_LOG}"))
    with _KNOWN_LOCK:
        _KNOWN_VERSIONS[table_path] = list(range(1, last + 1))


def remove_versions(spark: SparkSession, table_path: str, versions: list[int]) -> list[int]:
    """Delete the data that only replaced versions use; returns those that were deleted.

    The newest version always stays. So do versions that an earlier process wrote: this one
    cannot know who still reads them. A version may use rows stored with later ones, so remove
    the oldest versions first; all later ones stay readable.
    """
    newest, removed = committed_versions(spark, table_path)[-1:], []
    for version in sorted(set(versions) - set(newest)):
        path = f"{table_path}/{VERSION_DIR}{version:08d}"
        if path in _WRITTEN:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            _WRITTEN.discard(path)
            removed.append(version)
    return removed


def stored_versions(spark: SparkSession, table_path: str, versions: list[int]) -> DataFrame:
    """The rows of several versions, each with its ``version``."""
    stored = (spark.read.option("basePath", table_path).option("mergeSchema", "true")
              .parquet(f"{table_path}/{VERSION_DIR}*").filter(F.col("version") >= min(versions)))
    # A version written as a full copy has no rows of earlier ones.
    since = F.coalesce("since", "version") if "since" in stored.columns else F.col("version")
    wanted = F.filter(F.array(*map(F.lit, sorted(versions))), lambda v: v.between(since, F.col("version")))
    return stored.withColumn("version", F.explode(wanted)).drop("since")
