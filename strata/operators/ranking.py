"""Top-1 per group, the shape behind de-duplication and the daily reports.

``row_number() == 1`` over a window is kept on purpose: Spark plans it as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards at most
one row per group.  A key that holds a large share of the rows (all null IDs, a
re-sent batch) is thus reduced before it is shuffled instead of landing whole on
one reducer.

Where nearly every row has a key of its own, that first limit removes next to nothing and
sorts each input split whole, so :func:`latest_by_id` shuffles first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"
_HASH = "__hash"


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``by`` group under ``order``; groups with null keys included."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str = "ingestion_ts",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """The row with the greatest ``sequence_by`` per key, kept whole.

    Rows tied on the sequence are ordered by ``tie_break`` (descending, nulls last),
    so the same row wins on every run and every partitioning.
    """
    order = [F.col(sequence_by).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]
    return top_per_group(df, keys, order)


def latest_by_id(df: DataFrame, key: str, sequence_by: str = "ingestion_ts", tie_break: Sequence[str] = ()) -> DataFrame:
    """The rows that :func:`latest` keeps, for a ``key`` that few rows share.

    Rows are sorted only after the shuffle, so a task's memory follows the size of shuffle partitions and not
    that of input splits.  They are sorted by a hash first, since IDs that begin alike are slow to compare.
    Rows without a key may be many; the latest of them is found apart, without a shuffle.
    """
    order = [F.col(c).desc_nulls_last() for c in (sequence_by, *tie_break)]
    keyed = df.where(F.col(key).isNotNull()).repartition(key).withColumn(_HASH, F.xxhash64(key))
    return top_per_group(keyed, [_HASH, key], order).drop(_HASH).unionByName(df.where(F.col(key).isNull()).orderBy(*order).limit(1))
