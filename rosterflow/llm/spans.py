"""Places of regular-expression matches in a text, with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int, value: string>>"
#: Items whose results are appended one by one; longer arrays are built from such slices,
#: since every append copies what is there.
SLICE = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def scanned(items: Column, state: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through ``items`` in order and return what ``step`` makes of them, an array of type ``kind``.

    ``step`` takes the state and an item, and returns the next state and an array of results.
    """
    def add(done: Column, item: Column) -> Column:
        return bound(F.struct(*[c.alias(n) for n, c in zip(("state", "new"), step(done["state"], item))]),
                     lambda s: F.struct(s["state"].alias("state"), F.concat(done["out"], s["new"]).alias("out")))

    def add_slice(done: Column, part: Column) -> Column:
        found = F.aggregate(part, F.struct(done["state"].alias("state"), F.array().cast(kind).alias("out")), add)
        return bound(found, lambda s: F.struct(s["state"].alias("state"), F.concat(done["out"], F.array(s["out"])).alias("out")))

    def parts(of: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(of) - 1) / SLICE).cast("int")), lambda k: F.slice(of, k * SLICE + 1, SLICE))

    start = F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
    return bound(items, lambda of: F.when(F.size(of) > 0, F.aggregate(parts(of), start, add_slice, lambda done: F.flatten(done["out"])))
                 .otherwise(F.array().cast(kind)))


def match_spans(text: Column, pattern: Column, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as start, end (code points, end exclusive) and
    value, the text of ``group``. The pattern must not match nothing.

    The text between the matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"))

    def add(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.char_length(part["gap"])
        end = start + F.char_length(part["hit"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))

    return scanned(F.filter(parts, lambda p: p["hit"].isNotNull()), F.lit(0), SPANS, add)
