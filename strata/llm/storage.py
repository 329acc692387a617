"""Cuts a plan by writing it once to the session's shared folder and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import fresh_dir


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a written table: computed once, and still there when an executor is lost."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
