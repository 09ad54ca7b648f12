"""Delimited text as positional string fields.

Lines split on every separator with no quote handling (a quoted comma still
splits) and empty fields, trailing ones included, stay ``''``. Header lines
are removed wherever they occur: a line equal to its file's first line,
ignoring a leading byte-order mark, is a header.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.lookups import bounded_broadcast
from rosterflow.sources.layouts import LAYOUTS, Layout

BOM = "﻿"


def split_fields(c, sep: str = ",") -> Column:
    """All fields of a line, empty ones kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, re.escape(sep), -1)


def strip_bom(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "^" + BOM, "")


def scan_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read text files as ``value`` (the raw line) and ``fields``."""
    return spark.read.text(path).withColumn("fields", split_fields("value", sep))


def drop_header_rows(lines: DataFrame, header: str, col: str = "value") -> DataFrame:
    """Remove every line equal to ``header`` (BOM ignored), repeated ones too."""
    return lines.filter(strip_bom(col) != header.lstrip(BOM))


def project_fields(df: DataFrame, layout: Layout, fields_col: str = "fields",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Name a layout's positions; lines shorter than the layout's width are
    flagged in ``short`` (missing positions read as NULL, never an error)."""
    cols = [F.get(F.col(fields_col), i).alias(name) for i, name in layout.fields]
    return df.select(*keep, *cols, (F.size(fields_col) < layout.width).alias("short"))


def conform_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns to a target schema: ``{source: target}`` in
    target order; unlisted columns are dropped."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def unique_lines(drop_lines: DataFrame) -> DataFrame:
    """Each (drop_id, file_name, line_no) once: a file delivered twice keeps
    the line of its earliest delivery, with that ``arrived_at``."""
    first = F.min(F.struct("arrived_at", "line"))
    return (drop_lines.groupBy("drop_id", "file_name", "line_no").agg(first.alias("f"))
            .select("drop_id", "file_name", "line_no", "f.arrived_at", "f.line"))


def file_headers(lines: DataFrame) -> DataFrame:
    """The first line of each (drop_id, file_name), BOM removed."""
    return (lines.filter(F.col("line_no") == 1)
            .groupBy("drop_id", "file_name").agg(F.min(strip_bom("line")).alias("header")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not headers, with their ``fields``.

    Headers are found by joining each line to its file's first line; the
    header table has one row per file, so it is broadcast when small and the
    lines themselves are never shuffled for this step.
    """
    headers = bounded_broadcast(file_headers(lines))
    joined = lines.join(headers, ["drop_id", "file_name"], "left")
    return (joined.filter(F.col("header").isNull() | (strip_bom("line") != F.col("header")))
            .drop("header")
            .withColumn("fields", split_fields("line")))


def parse_extract_lines(drop_lines: DataFrame) -> DataFrame:
    """All ``.csv`` files of all drops as positional fields, headers dropped."""
    lines = unique_lines(drop_lines.filter(F.col("file_name").endswith(".csv")))
    return data_lines(lines).select("drop_id", "file_name", "line_no", "fields")


def layout_table(spark: SparkSession, files=None) -> DataFrame:
    """(file_name, expected) widths of the parsed extracts."""
    rows = [(name, LAYOUTS[name].width) for name in (files or LAYOUTS)]
    return spark.createDataFrame(rows, "file_name string, expected int")


def extract_rejects(drop_lines: DataFrame) -> DataFrame:
    """Data lines with fewer fields than their file's layout needs."""
    spark = drop_lines.sparkSession
    widths = F.broadcast(layout_table(spark))
    lines = unique_lines(drop_lines.join(widths.select("file_name"), "file_name", "left_semi"))
    parsed = data_lines(lines).join(widths, "file_name")
    return (parsed.withColumn("field_count", F.size("fields").cast("int"))
            .filter(F.col("field_count") < F.col("expected"))
            .select("drop_id", "file_name", "line_no", "field_count", "expected", "line"))


def extract_rows(lines_with_fields: DataFrame, file_name: str,
                 keep: tuple[str, ...] = ("drop_id", "line_no", "arrived_at")) -> DataFrame:
    """The usable rows of one extract file: named fields, short lines removed."""
    layout = LAYOUTS[file_name]
    rows = project_fields(lines_with_fields.filter(F.col("file_name") == file_name), layout,
                          keep=keep)
    return rows.filter(~F.col("short")).drop("short")


def read_extract(spark: SparkSession, path: str, layout: Layout, sep: str = ",",
                 header: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read one delimited extract (a file or folder of text files).

    Returns (rows, rejects): rows has the layout's named fields; rejects has
    the raw lines shorter than the layout. Header lines are removed wherever
    they occur; without ``header`` it is the first line of the first file by
    name that has any (a small job reads it).
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if header is None:
        firsts = (spark.read.text(file).head() for file in sorted(lines.inputFiles()))
        header = next((row["value"] for row in firsts if row), "")
    body = drop_header_rows(lines, header, col="line").withColumn("fields", split_fields("line", sep))
    projected = project_fields(body, layout, keep=("line",))
    rows = projected.filter(~F.col("short")).drop("short", "line")
    rejects = (projected.filter(F.col("short")).select("line")
               .withColumn("field_count", F.size(split_fields("line", sep)).cast("int"))
               .withColumn("expected", F.lit(layout.width)))
    return rows, rejects


def read_extract_folder(spark: SparkSession, folder: str, files=None) -> dict[str, DataFrame]:
    """The extracts of one drop folder (``A01.csv`` ... ``badges.csv``) as
    DataFrames named by table; files that are absent are skipped."""
    out = {}
    for name in files or LAYOUTS:
        layout = LAYOUTS[name]
        try:
            rows, _ = read_extract(spark, f"{folder.rstrip('/')}/{name}", layout)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                continue
            raise
        out[layout.table] = rows
    return out
