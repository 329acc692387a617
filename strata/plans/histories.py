"""Type-2 histories stored as tables that grow by small additions.

Each addition holds the versions of the keys that it changes, whole, with a generation number
greater than all before it; readers take every key's newest generation.  A fold thus writes only
what changed and leaves existing files as they are.  A key that has lost all its rows gets one
without validity, which readers leave out.  After ``MOST_FOLDERS`` additions the table is written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.history import scd2
from strata.sources.tables import Tables
from strata.spec import START_AT, EntitySpec

GENERATION = "__GENERATION"
#: Folders of a table that grows by additions from which on it is written anew.
MOST_FOLDERS = 16


def having(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys`` (a column of the same name); null is a key."""
    wanted = keys.select(F.col(key).alias("__wanted")).distinct()
    return df.join(wanted, F.col(key).eqNullSafe(F.col("__wanted")), "left_semi")


def newest_rows(tables: Tables, name: str, key: str | None = None) -> DataFrame:
    """The rows of every ``key`` (by default the first column) in the last addition that holds it, with their generation.

    Only later additions are grouped by key; the rows of the first build are joined to the result, so
    a large table with small additions is not shuffled.
    """
    folders = tables.folders(name)
    stored = tables.read(name, folders)
    if len(folders) > 1:
        key = key or stored.columns[0]
        newest = stored.where(F.col(GENERATION) > 0).groupBy(F.col(key).alias("__key")).agg(F.max(GENERATION).alias("__newest"))
        stored = stored.join(newest, F.col(key).eqNullSafe(F.col("__key")), "left")
        stored = stored.where(F.col(GENERATION) == F.coalesce("__newest", F.lit(0))).drop("__key", "__newest")
    return stored


def read_history(tables: Tables, name: str) -> DataFrame:
    """The newest versions of every key of a stored history."""
    return newest_rows(tables, name).where(F.col(START_AT).isNotNull()).drop(GENERATION)


def publish_history(tables: Tables, name: str, history: DataFrame, loads: DataFrame | None = None) -> DataFrame:
    """Store a whole history as a new version of its table."""
    return tables.publish(history.withColumn(GENERATION, F.lit(0)), name, loads=loads)


def _changes(history: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Versions in ``history`` of the keys that have others in ``stored``; keys that it lacks get an empty one."""
    columns = history.columns
    both = history.withColumn("__new", F.lit(True)).unionByName(stored.withColumn("__new", F.lit(False)))
    versions = both.groupBy(*columns).agg(F.max("__new").alias("__new"), (F.count(F.lit(1)) == 1).alias("__alone"))
    of_key = Window.partitionBy(key)
    versions = versions.withColumns({"__changed": F.max("__alone").over(of_key), "__left": F.max("__new").over(of_key)})
    kept = versions.where(F.col("__changed") & (F.col("__new") | ~F.col("__left")))
    return kept.select(key, *(F.when(F.col("__new"), F.col(c)).alias(c) for c in columns if c != key)).distinct()


def rebuild_keys(tables: Tables, name: str, spec: EntitySpec, rows: DataFrame, keys: DataFrame, loads: DataFrame | None = None) -> None:
    """Bring the stored versions of ``keys`` up to date with ``rows``, which holds all conformed rows.

    Doing it again changes nothing.  ``loads`` are those that the history holds from then on.
    """
    folders = tables.folders(name)
    if not folders:
        publish_history(tables, name, scd2(rows, spec.key, spec.attributes), loads)
        return
    history = scd2(having(rows, spec.key, keys), spec.key, spec.attributes)
    changes = _changes(history, having(read_history(tables, name), spec.key, keys), spec.key)
    tables.append(changes.withColumn(GENERATION, F.lit(len(folders))), name, loads)
    if len(folders) + 1 >= MOST_FOLDERS:
        publish_history(tables, name, read_history(tables, name), tables.loads(name))


def fold_history(tables: Tables, name: str, spec: EntitySpec, rows: DataFrame) -> None:
    """Fold conformed ``rows`` into the history ``name``, which is created if absent.

    What was folded before is kept in the table ``<name>__rows``, so late rows are placed by their load time
    as in a full build, and replays change nothing.  Histories built in another way cannot be folded into.
    """
    log = f"{name}__rows"
    if tables.exists(name) and not tables.exists(log):
        raise ValueError(f"history {name} was not built by folding: {log} is missing")
    seen = rows.select(spec.key, "ingestion_ts", *spec.attributes).distinct().persist()
    try:
        if tables.exists(log):
            tables.append(seen.subtract(having(tables.read(log), spec.key, seen)), log)
            if len(tables.folders(log)) >= MOST_FOLDERS:
                tables.publish(tables.read(log), log)
        else:
            tables.publish(seen, log)
        rebuild_keys(tables, name, spec, tables.read(log), seen)
    finally:
        seen.unpersist()
