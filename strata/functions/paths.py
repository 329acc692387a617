"""Expressions over landing-zone paths: file names, delivery batches, routing, ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.spec import EntitySpec

# Folder that holds the deliveries; the batch is the first folder below it.
LANDING_MARKER = "/landing/"
# Label of a file that sits directly in the landing folder.
UNKNOWN_BATCH = "unknown"
# Batches named day_<N> sort by N; other labels sort after them, by text.
DAY_BATCH = r"^day_([0-9]+)$"


def file_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.substring_index(path, "/", -1)


def snapshot_batch(path: Column) -> Column:
    """First folder below the last ``/landing/`` of the path, or ``unknown``.

    Without ``/landing/`` the whole path is used, so ``/x/y.csv`` gives the empty string.
    """
    after = F.element_at(F.split(path, LANDING_MARKER, -1), -1)
    return F.when(after.contains("/"), F.substring_index(after, "/", 1)).otherwise(F.lit(UNKNOWN_BATCH))


def route(name: Column, specs: Sequence[EntitySpec]) -> Column:
    """Entity of the first spec whose pattern occurs in the lower-cased file name, else null."""
    lowered = F.lower(name)
    expr = None
    for spec in specs:
        cond = lowered.contains(spec.pattern)
        expr = F.when(cond, F.lit(spec.name)) if expr is None else expr.when(cond, F.lit(spec.name))
    return expr if expr is not None else F.lit(None).cast("string")


def batch_order(batch: Column) -> Column:
    """Sort key for natural batch order: day_2 before day_10, other labels last, by text."""
    n = F.regexp_extract(batch, DAY_BATCH, 1)
    is_day = batch.rlike(DAY_BATCH)
    return F.struct(
        F.when(is_day, F.lit(0)).otherwise(F.lit(1)).alias("rank"),
        F.when(is_day, n.cast("decimal(38,0)")).alias("day"),
        batch.alias("label"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
