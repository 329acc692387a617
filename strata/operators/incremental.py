"""Incremental maintenance of latest-row tables: fold new rows into stored state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.operators.ranking import latest


def merge_latest(
    state: DataFrame,
    rows: DataFrame,
    key: str,
    sequence_by: str = "ingestion_ts",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """``state``, which has the latest row per key, with ``rows`` upserted.

    A stored row is replaced only by a row with a greater sequence value (or an equal
    one that wins the same tie-break as a full rebuild), so replays change nothing.
    """
    return latest(state.unionByName(rows.select(*state.columns)), [key], sequence_by, tie_break)
