"""Leaves out rows that a join would drop, before they are shuffled for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits that keys are marked in.  They are sent to every task, so their number is fixed.
MARK_WORDS = 1 << 18


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key`` is in ``keys`` (a column of the same name), and few others.

    Each key marks one of 16 million bits, so of the other rows about one in sixteen stays for every million keys;
    the join itself is still to follow.  Rows without a key are left out.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARK_WORDS * 64))
    word, bit = F.shiftright(place, 6), F.expr("shiftleft(1L, CAST(__place & 63 AS INT))")
    marked = keys.where(F.col(key).isNotNull()).select(place.alias("__place")).select(F.shiftright("__place", 6).alias("__word"), bit.alias("__bit"))
    marks = marked.groupBy("__word").agg(F.bit_or("__bit").alias("__marks"))
    placed = rows.where(F.col(key).isNotNull()).withColumn("__place", place).withColumn("__at", word)
    found = placed.join(F.broadcast(marks), F.col("__at") == F.col("__word")).where(F.col("__marks").bitwiseAND(bit) != 0)
    return found.select(*(F.col(f"`{c}`") for c in rows.columns))
