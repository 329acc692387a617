"""Joins on keys of which a few hold a large share of all rows, such as best-selling products.

A shuffled join sends all rows of one key to one task.  Here keys that are popular enough to matter
are found with a sketch, and their rows are spread over several tasks, each with a copy of the
dimension's row.  Rows without a key, which find nothing, are spread as well.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of all rows from which a key counts as popular; so at most 1,000 keys do.
POPULAR_SHARE = 0.001


@dataclass(frozen=True)
class PopularKeys:
    """Popular values per column, and into how many pieces the rows of each are spread."""

    values: dict[str, list] = field(default_factory=dict)
    pieces: dict[str, int] = field(default_factory=dict)


def popular_keys(rows: DataFrame, columns: list[str], share: float = POPULAR_SHARE) -> PopularKeys:
    """The non-null values of ``columns`` that hold about ``share`` of the rows or more.

    One pass with a frequent-items sketch per column, whose size does not depend on the rows.  Its counts
    can be off by a tenth of ``share``, so a value near the limit may or may not be named.
    """
    if not columns:
        return PopularKeys()
    most = round(2 / share)
    sketches = [F.expr(f"approx_top_k(`{c}`, {most}, {20 * most})").alias(c) for c in columns]
    found = rows.agg(F.count(F.lit(1)).alias("__rows"), *sketches).first()
    values, pieces = {}, {}
    for column in columns:
        often = [entry for entry in found[column] or [] if entry["count"] >= max(2, share * found["__rows"])]
        values[column] = [entry["item"] for entry in often if entry["item"] is not None]
        pieces[column] = round(max((entry["count"] for entry in often), default=0) / max(1, share * found["__rows"])) + 1
    return PopularKeys(values, pieces)


def look_up(rows: DataFrame, dimension: DataFrame, key: str, value: str, popular: PopularKeys | None = None, spread_by: str | None = None) -> DataFrame:
    """``rows`` with ``value`` of the ``dimension`` row that has the same ``key``, else null.

    ``dimension`` has one row per key.  The rows of ``popular`` keys are spread by a hash of the column
    ``spread_by``, which should differ from row to row.
    """
    found = dimension.select(F.col(key).alias("_key"), value)
    if popular is None or key not in popular.values:
        return rows.join(found, F.col(key) == F.col("_key"), "left").drop("_key")
    often, pieces = popular.values[key], popular.pieces[key]
    piece = F.pmod(F.xxhash64(spread_by), F.lit(pieces)).cast("int")
    spread = rows.withColumn("_piece", F.when(F.col(key).isNull() | F.col(key).isin(often), piece).otherwise(0))
    every = F.when(F.col("_key").isin(often), F.sequence(F.lit(0), F.lit(pieces - 1))).otherwise(F.array(F.lit(0)))
    copies = found.withColumn("_copy", F.explode(every))
    return spread.join(copies, (F.col(key) == F.col("_key")) & (F.col("_piece") == F.col("_copy")), "left").drop("_key", "_piece", "_copy")
