"""Type-2 slowly changing dimension history.

A history has one row per version of a key: the tracked values, ``__START_AT`` (the
sequence value of the row that opened the version) and ``__END_AT`` (the next
version's start; null for the open version).  Versions are half-open intervals with
no gaps or overlaps.  Rules:

* rows are ordered by the sequence column (load time), not by arrival;
* of several rows with the same key and sequence value exactly one counts;
* a row opens a version when it is the key's first or its tracked values differ from
  the previous counted row's (null equals null and differs from any value);
* a key missing from later deliveries stays open (no implied deletes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.spec import END_AT, START_AT

_VALUES = "__values"
_PREV = "__prev"


def observations(rows: DataFrame, key: str, sequence_by: str, tracked: Sequence[str]) -> DataFrame:
    """One row per (key, sequence value): the counted rows that history is built from.

    Ties are resolved by the largest tracked-value struct, a whole-row and repeatable
    choice.  This is an aggregate with a map-side partial step, so a hot key (for
    example all rows with a null key) is combined before the shuffle.
    """
    return rows.groupBy(key, sequence_by).agg(F.max(F.struct(*tracked)).alias(_VALUES))


def versions_from_observations(
    obs: DataFrame, key: str, sequence_by: str, tracked: Sequence[str]
) -> DataFrame:
    """Collapse counted rows into versions with one window over the key.

    ``lag`` finds change points, ``lead`` closes each version; both use the same window
    specification, so Spark shuffles and sorts once.
    """
    w = Window.partitionBy(key).orderBy(sequence_by)
    changes = obs.withColumn(_PREV, F.lag(_VALUES).over(w)).where(
        F.col(_PREV).isNull() | ~F.col(_VALUES).eqNullSafe(F.col(_PREV))
    )
    return changes.select(
        F.col(key),
        *[F.col(f"{_VALUES}.{c}").alias(c) for c in tracked],
        F.col(sequence_by).alias(START_AT),
        F.lead(sequence_by).over(w).alias(END_AT),
    )


def scd2(rows: DataFrame, key: str, tracked: Sequence[str], sequence_by: str = "ingestion_ts") -> DataFrame:
    """Full type-2 history of ``rows`` by ``key``, sequenced by ``sequence_by``."""
    return versions_from_observations(observations(rows, key, sequence_by, tracked), key, sequence_by, tracked)


def current_values(rows: DataFrame, key: str, tracked: Sequence[str], sequence_by: str = "ingestion_ts") -> DataFrame:
    """Key and tracked values of each key's open version, without building the history.

    The open version holds the values of the key's last counted row, so a top-1 per
    key under the same tie rule as :func:`observations` gives the same values with one
    shuffle and a map-side limit.  Validity columns are not produced.
    """
    from strata.operators.ranking import top_per_group

    ranked = rows.select(key, sequence_by, F.struct(*tracked).alias(_VALUES))
    top = top_per_group(ranked, [key], [F.col(sequence_by).desc_nulls_last(), F.col(_VALUES).desc()])
    return top.select(key, *[F.col(f"{_VALUES}.{c}").alias(c) for c in tracked])


def current(history: DataFrame) -> DataFrame:
    """Open versions only: one row per key."""
    return history.where(F.col(END_AT).isNull())


def as_of(history: DataFrame, instant) -> DataFrame:
    """Versions valid at ``instant`` (a timestamp literal or column): at most one per key."""
    t = instant if hasattr(instant, "cast") and not isinstance(instant, str) else F.lit(instant)
    return history.where((F.col(START_AT) <= t) & (F.col(END_AT).isNull() | (t < F.col(END_AT))))
