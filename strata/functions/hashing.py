"""Record hash of business attributes, used to spot re-deliveries of identical rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between the hashed values.
HASH_SEPARATOR = "||"


def plain_number(c: Column) -> Column:
    """A double as text: ``12.5``, ``0.0005``, and ``1.0E7`` from ten million on."""
    small = (F.abs(c) < 1e-3) & (c != 0)
    return F.when(small, F.regexp_replace(c.cast("decimal(38,30)").cast("string"), "0+$", "")).otherwise(c.cast("string"))


def record_hash(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values' text joined by ``||``; null counts as ''."""
    parts = [F.coalesce(v.cast("string"), F.lit("")) for v in values]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)
