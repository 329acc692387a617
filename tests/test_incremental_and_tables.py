"""Incremental history and upserts equal full rebuilds; published tables replace safely.
All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.history import scd2
from strata.plans.histories import fold_history, read_history
from strata.session import fresh_dir
from strata.sources.tables import Tables
from strata.spec import STORES

ROWS = "StoreID string, StoreName string, City string, Region string, ingestion_ts timestamp"


def ts(day):
    return dt.datetime(2026, 3, day, 5, tzinfo=dt.timezone.utc)


def _versions(df):
    return sorted((r.StoreID or "", r.Region, r["__START_AT"].day, r["__END_AT"].day if r["__END_AT"] else 0)
                  for r in df.collect())


def test_late_row_splits_a_collapsed_version_and_replay_changes_nothing(spark):
    tables = Tables(spark, fresh_dir(spark, "test-history"))
    first = spark.createDataFrame([("S1", "n", "c", "A", ts(1)), ("S1", "n", "c", "A", ts(3))], ROWS)
    late = spark.createDataFrame([("S1", "n", "c", "B", ts(2)), (None, "n", "c", "Z", ts(2))], ROWS)
    fold_history(tables, "h", STORES, first)
    assert _versions(read_history(tables, "h")) == [("S1", "A", 1, 0)]
    fold_history(tables, "h", STORES, late)
    fold_history(tables, "h", STORES, late)
    fold_history(tables, "h", STORES, first)
    expected = _versions(scd2(first.unionByName(late), "StoreID", STORES.attributes))
    assert _versions(read_history(tables, "h")) == expected
    assert ("S1", "B", 2, 3) in expected and ("S1", "A", 3, 0) in expected


TX = (
    "TransactionID string, Date date, CustomerID string, ProductID string, StoreID string, Quantity int, "
    "Discount double, PaymentMethod string, snapshot_batch string, ingestion_ts timestamp, "
    "source_file_path string, source_file_name string"
)


def test_publish_replaces_rows_and_schema_and_may_read_itself(spark):
    tables = Tables(spark, fresh_dir(spark, "test-publish"))
    tables.publish(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "t")
    tables.publish(tables.read("t").where("k = 2").select((F.col("k") * 10).alias("k")), "t")
    out = tables.read("t")
    assert out.columns == ["k"] and [r.k for r in out.collect()] == [20]


def test_append_widens_schema(spark):
    tables = Tables(spark, fresh_dir(spark, "test-append"))
    tables.append(spark.createDataFrame([("1", "a")], "k string, v string"), "raw")
    tables.append(spark.createDataFrame([("b", "2", "x")], "v string, k string, n string"), "raw")
    got = sorted(tuple(r) for r in tables.read("raw").select("k", "v", "n").collect())
    assert got == [("1", "a", None), ("2", "b", "x")]


def _stopped_write(tables, name, version, rows):
    """What a write leaves when it stops before its commit: files, but no mark of completeness."""
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tables.location(name)}/{version}/stopped")


def test_stopped_writes_do_not_count_and_can_be_repeated(spark):
    tables = Tables(spark, fresh_dir(spark, "test-stopped"))
    first = spark.createDataFrame([("S1", "n", "c", "A", ts(1)), ("S2", "n", "c", "A", ts(1))], ROWS)
    change = spark.createDataFrame([("S1", "n", "c", "B", ts(2))], ROWS)
    _stopped_write(tables, "raw", "v00000000", first)
    assert not tables.exists("raw")
    tables.append(first, "raw")
    _stopped_write(tables, "raw", "v00000000-again", change)
    tables.append(change, "raw")
    assert tables.read("raw").count() == 3

    fold_history(tables, "h", STORES, first)
    _stopped_write(tables, "h", "v00000002-stopped", change)
    assert _versions(read_history(tables, "h")) == [("S1", "A", 1, 0), ("S2", "A", 1, 0)]
    fold_history(tables, "h", STORES, change)
    expected = _versions(scd2(first.unionByName(change), "StoreID", STORES.attributes))
    assert _versions(read_history(tables, "h")) == expected


def test_tagged_version_is_known_once_complete(spark):
    tables = Tables(spark, fresh_dir(spark, "test-tags"))
    rows = spark.range(3)
    _stopped_write(tables, "t", "v00000001-batch-1", rows)
    assert not tables.has_tag("t", "batch-1")
    tables.publish(rows, "t", tag="batch-1")
    tables.publish(rows, "t")
    assert tables.has_tag("t", "batch-1") and not tables.has_tag("t", "batch-2")
