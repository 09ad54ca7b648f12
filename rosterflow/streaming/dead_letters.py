"""Dead letters: landed lines that no loader can use, with the reason.

Reasons, first match wins: ``unknown file`` (a file that is neither an
extract nor a required attachment), ``short row`` (fewer fields than the
file's layout), ``unparsable date: <field>`` (a non-blank date field that is
not 8, 6 or 4 digits). Headers are not dead letters. Each micro-batch holds
whole file deliveries, so a file's header is found within its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.sources.delimited import data_lines, split_fields
from rosterflow.sources.layouts import LAYOUTS, REQUIRED_FILES

# Date fields per extract, by layout name, checked for readable dates.
DATE_FIELDS = {
    "A01.csv": ["birth_date", "work_start_date", "affiliation_date"],
    "A02.csv": ["start_date", "end_date"],
    "A05.csv": ["approved_date", "end_date"],
    "A06.csv": ["obtained_date"],
    "A08.csv": ["enrolled_date", "graduated_date", "degree_date"],
    "A14.csv": ["approved_date", "revoked_date"],
    "A30.csv": ["exit_date"],
    "A36.csv": ["birth_date"],
}
READABLE_DATE = r"^(\d{8}|\d{6}|\d{4})?$"


def _date_reason() -> F.Column:
    fields = F.col("fields")
    reason = None
    for file_name, names in DATE_FIELDS.items():
        positions = dict((n, i) for i, n in LAYOUTS[file_name].fields)
        for name in names:
            value = F.trim(F.coalesce(F.get(fields, positions[name]), F.lit("")))
            cond = (F.col("file_name") == file_name) & ~value.rlike(READABLE_DATE)
            text = F.lit(f"unparsable date: {name}")
            reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    return reason


def dead_letters(lines: DataFrame) -> DataFrame:
    """Classify landed lines; returns only the unusable ones with a reason."""
    known = list(LAYOUTS) + [f for f in REQUIRED_FILES if f not in LAYOUTS]
    width = F.lit(None).cast("int")
    for name, layout in LAYOUTS.items():
        width = F.when(F.col("file_name") == name, F.lit(layout.width)).otherwise(width)
    lines = lines.select("drop_id", "file_name", "arrived_at", "line_no", "line")
    # Only known files have a header.
    unknown = ~F.col("file_name").isin(*known)
    body = data_lines(lines.filter(~unknown)).unionByName(
        lines.filter(unknown).withColumn("fields", split_fields("line")))
    reason = (F.when(~F.col("file_name").isin(*known), F.lit("unknown file"))
              .when(F.col("file_name").isin(*LAYOUTS) & (F.size("fields") < width), F.lit("short row")))
    date_reason = _date_reason()
    full = F.coalesce(reason, date_reason)
    return (body.withColumn("reason", full).filter(F.col("reason").isNotNull())
            .select("drop_id", "file_name", "arrived_at", "line_no", "reason", "line"))


def write_dead_letters(path: str):
    """foreachBatch writer: each batch's dead letters under its own folder,
    replaced if the batch is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        dead_letters(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


__all__ = ["dead_letters", "write_dead_letters"]
