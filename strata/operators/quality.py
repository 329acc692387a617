"""Monitoring reports over the raw and history tables.

Each report is a small number of aggregations.  Where a key can be hot (all rows with a
null ID form one group), the work is split into a first aggregate on a finer key that
Spark combines map-side, and a second aggregate over the much smaller result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.paths import DAY_BATCH, batch_order, utc_date
from strata.operators.conform import union_all
from strata.spec import END_AT, START_AT, TRANSACTIONS

# Transaction columns compared to decide whether two deliveries of an ID disagree.
COMPARED_TRANSACTION_COLUMNS = tuple(c for c in TRANSACTIONS.column_names if c != TRANSACTIONS.key)


def orphan_transactions(transactions: DataFrame, current_products: DataFrame, current_stores: DataFrame) -> DataFrame:
    """Transactions whose ProductID or StoreID finds no current dimension row (exact text)."""
    p = current_products.select(F.col("ProductID").alias("_pid"), F.lit(True).alias("_p"))
    s = current_stores.select(F.col("StoreID").alias("_sid"), F.lit(True).alias("_s"))
    t = transactions.select("TransactionID", "ProductID", "StoreID")
    return (
        t.join(p, F.col("ProductID") == F.col("_pid"), "left")
        .join(s, F.col("StoreID") == F.col("_sid"), "left")
        .select(
            "TransactionID",
            "ProductID",
            "StoreID",
            F.col("_p").isNull().alias("missing_product"),
            F.col("_s").isNull().alias("missing_store"),
        )
        .where(F.col("missing_product") | F.col("missing_store"))
    )


def duplicate_deliveries(conformed: DataFrame, key: str = "TransactionID",
                         compared: tuple[str, ...] = COMPARED_TRANSACTION_COLUMNS) -> DataFrame:
    """Keys delivered more than once: row, file and load counts, and whether copies disagree.

    ``conflicting``: the copies differ in a compared column (null equals null).
    ``tied_latest``: several copies share the latest load time and differ.

    Keys delivered more than once are found first with a count that Spark combines
    map-side; only their rows go through the exact comparison, first per (key, load
    time, file) and then per key, as counts and extremes of fixed size.  The null key is
    matched null-safely, so it is one group.
    """
    values = F.struct(*compared)
    repeated = conformed.groupBy(key).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    rows = conformed.join(
        repeated.select(F.col(key).alias("_k")), conformed[key].eqNullSafe(F.col("_k")), "left_semi"
    )
    per_file = rows.groupBy(key, "ingestion_ts", "source_file_path").agg(
        F.count(F.lit(1)).alias("_n"), F.min(values).alias("_lo"), F.max(values).alias("_hi")
    )
    before_all = F.min(F.struct((-F.unix_micros("ingestion_ts")).alias("t"), F.col("_lo").alias("v")))
    after_all = F.max(F.struct(F.col("ingestion_ts").alias("t"), F.col("_hi").alias("v")))
    return per_file.groupBy(key).agg(
        F.sum("_n").alias("row_count"),
        F.countDistinct("source_file_path").alias("file_count"),
        F.countDistinct("ingestion_ts").alias("load_count"),
        (F.min("_lo") != F.max("_hi")).alias("conflicting"),
        (before_all["v"] != after_all["v"]).alias("tied_latest"),
    ).where(F.col("row_count") > 1)


def loaded_files(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (entity, file path, batch, load time) of the raw tables."""
    frames = [
        df.select(
            F.col("entity_name").alias("entity"),
            F.col("source_file_path").alias("file_path"),
            "snapshot_batch",
            "ingestion_ts",
        ).distinct()
        for df in raw_tables.values()
    ]
    return union_all(frames).distinct()


def late_loaded_files(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Loaded files overtaken by a file of the same entity from a later day_N delivery.

    ``overtaken_by`` counts the files of the same entity with a greater N and an earlier
    load time.  A file is matched with the later deliveries that had begun to load before
    it, which only late files have, and each match reads off a running count of that
    delivery's loads, so no two files are compared with each other.
    """
    late = ("file_path", "snapshot_batch", "ingestion_ts")
    files = loaded_files(raw_tables).where(F.col("snapshot_batch").rlike(DAY_BATCH)).select(
        "entity",
        F.regexp_extract("snapshot_batch", DAY_BATCH, 1).cast("decimal(38,0)").alias("_n"),
        F.unix_micros("ingestion_ts").alias("_at"),
        *late,
    )
    begun = files.groupBy(F.col("entity").alias("_e"), F.col("_n").alias("_later")).agg(F.min("_at").alias("_first"))
    matched = files.join(
        begun, (F.col("entity") == F.col("_e")) & (F.col("_later") > F.col("_n")) & (F.col("_first") < F.col("_at"))
    )
    loads = files.select("entity", "_n", "_at", F.lit(1).alias("_load"), *(F.lit(None).cast(files.schema[c].dataType).alias(c) for c in late))
    asked = matched.select("entity", F.col("_later").alias("_n"), "_at", F.lit(0).alias("_load"), *late)
    before = Window.partitionBy("entity", "_n").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    counted = loads.unionByName(asked).withColumn("_before", F.sum("_load").over(before)).where("_load = 0")
    return counted.groupBy("entity", *late).agg(F.sum("_before").alias("overtaken_by"))


def schema_drift(landing: DataFrame, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Header layouts used by each entity's loaded files, with file count and batch span."""
    loaded = loaded_files(raw_tables).select("entity", "file_path", "snapshot_batch").distinct()
    files = landing.select("file_path", "header_line").join(loaded, "file_path")
    ordered = F.struct(batch_order(F.col("snapshot_batch")).alias("o"), F.col("snapshot_batch").alias("b"))
    return files.groupBy("entity", "header_line").agg(
        F.countDistinct("file_path").alias("file_count"),
        F.size(F.split(F.col("header_line"), ",", -1)).alias("column_count"),
        F.min(ordered)["b"].alias("first_batch"),
        F.max(ordered)["b"].alias("last_batch"),
    ).select("entity", "header_line", "file_count", "column_count", "first_batch", "last_batch")


def version_summary(history: DataFrame, key: str, entity: str) -> DataFrame:
    """Keys, versions, open versions, changed keys and inconsistent keys of one history.

    A key is inconsistent when a closed version does not end where its next version
    starts, a version does not end after it starts, or it has other than one open
    version.  The window is per key and a key has few versions.
    """
    w = Window.partitionBy(key).orderBy(START_AT)
    nxt = F.lead(START_AT).over(w)
    flagged = history.select(
        key,
        F.col(END_AT).isNull().alias("_open"),
        (
            (F.col(END_AT).isNotNull() & (nxt.isNull() | (F.col(END_AT) != nxt)))
            | (F.col(END_AT).isNull() & nxt.isNotNull())
            | (F.col(END_AT).isNotNull() & (F.col(END_AT) <= F.col(START_AT)))
        ).alias("_bad"),
    )
    per_key = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum(F.col("_open").cast("long")).alias("_open"),
        F.max(F.col("_bad")).alias("_bad"),
    )
    return per_key.agg(
        F.count(F.lit(1)).alias("key_count"),
        F.sum("_versions").alias("version_count"),
        F.sum("_open").alias("open_count"),
        F.count(F.when(F.col("_versions") > 1, True)).alias("changed_keys"),
        F.count(F.when(F.col("_bad") | (F.col("_open") != 1), True)).alias("bad_keys"),
    ).select(F.lit(entity).alias("entity"), "*")


def history_changes_by_day(history: DataFrame, key: str, entity: str) -> DataFrame:
    """New and changed keys per UTC load day, from one history."""
    w = Window.partitionBy(key).orderBy(START_AT)
    first = F.row_number().over(w) == 1
    return (
        history.select(utc_date(F.col(START_AT)).alias("load_date"), first.alias("_first"))
        .groupBy("load_date")
        .agg(
            F.count(F.when(F.col("_first"), True)).alias("new_keys"),
            F.count(F.when(~F.col("_first"), True)).alias("changed_keys"),
        )
        .select(F.lit(entity).alias("entity"), "load_date", "new_keys", "changed_keys")
    )


def rejects_by_file(rejected: DataFrame) -> DataFrame:
    """Rejected values per delivered file and column: how many, and how many distinct keys.

    Input is the output of :func:`strata.operators.conform.rejects`; one aggregate, combined
    map-side, so a file with many bad values costs no more than its rows.
    """
    return rejected.groupBy("entity", "source_file_path", "column_name").agg(
        F.count(F.lit(1)).alias("rejected_values"),
        F.countDistinct("key_value").alias("distinct_keys"),
        F.min("ingestion_ts").alias("first_loaded"),
    )
