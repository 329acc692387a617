"""Streaming jobs on made-up transaction rows, staged as Parquet files per load."""

import datetime as dt
import gzip
import tempfile
from pathlib import Path

from strata.plans.histories import read_history
from strata.session import fresh_dir
from strata.sources.tables import Tables
from strata.spec import STORES
from strata.streaming import jobs

RAW = (
    "TransactionID string, Date string, CustomerID string, ProductID string, StoreID string, Quantity string, "
    "Discount string, PaymentMethod string, source_file_path string, source_file_name string, "
    "snapshot_batch string, ingestion_ts timestamp, entity_name string"
)


def _load(spark, folder, rows, day):
    ts = dt.datetime(2026, 3, day, 5, tzinfo=dt.timezone.utc)
    full = [r + (f"/l/day_{day}/t.csv", "t.csv", f"day_{day}", ts, "transactions") for r in rows]
    spark.createDataFrame(full, RAW).coalesce(1).write.mode("append").parquet(folder)


def test_a_small_micro_batch_is_stored_in_one_file(spark):
    folder = fresh_dir(spark, "test-small-src")
    tables = Tables(spark, fresh_dir(spark, "test-small"))
    products = spark.createDataFrame([("P1", 10.0)], "ProductID string, UnitPrice double")
    stores = spark.createDataFrame([("S1", "West")], "StoreID string, Region string")
    _load(spark, folder, [(f"T{i}", "2026-03-01", "C", "P1", "S1", "1", None, "Card") for i in range(100)], 2)
    source = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    jobs.stream_sales_totals(source, tables, "totals", ["Date"], products, stores, fresh_dir(spark, "test-small-ck")).awaitTermination()
    assert tables.read("totals").first()["__sum"] == 1000.0
    assert len(tables.read("totals__latest").inputFiles()) == 1


def test_a_second_stream_adds_to_the_same_totals(spark):
    tables = Tables(spark, fresh_dir(spark, "test-two-streams"))
    products = spark.createDataFrame([("P1", 10.0)], "ProductID string, UnitPrice double")
    stores = spark.createDataFrame([("S1", "West")], "StoreID string, Region string")
    for day in (2, 3):
        folder = fresh_dir(spark, "test-two-streams-src")
        _load(spark, folder, [(f"T{day}", "2026-03-01", "C", "P1", "S1", "1", None, "Card")], day)
        source = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
        checkpoint = fresh_dir(spark, "test-two-streams-ck")
        jobs.stream_sales_totals(source, tables, "totals", ["Date"], products, stores, checkpoint).awaitTermination()
    assert tables.read("totals").first()["__sum"] == 20.0


def test_a_changed_price_does_not_distort_totals(spark):
    tables = Tables(spark, fresh_dir(spark, "test-price"))
    folder, checkpoint = fresh_dir(spark, "test-price-src"), fresh_dir(spark, "test-price-ck")
    stores = spark.createDataFrame([("S1", "West")], "StoreID string, Region string")
    for day, price, quantity in ((2, 10.0, "1"), (3, 15.0, "2")):
        _load(spark, folder, [("T1", "2026-03-01", "C", "P1", "S1", quantity, None, "Card")], day)
        source = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
        products = spark.createDataFrame([("P1", price)], "ProductID string, UnitPrice double")
        jobs.stream_sales_totals(source, tables, "totals", ["Date"], products, stores, checkpoint).awaitTermination()
    assert tables.read("totals").first()["__sum"] == 30.0


def test_a_repaired_file_is_loaded_by_the_restarted_stream(spark):
    root = Path(tempfile.mkdtemp(prefix="strata-landing-"))
    folder = root / "lake/landing/day_1"
    folder.mkdir(parents=True)
    (folder / "stores_a.csv.gz").write_bytes(b"made up: not gzip at all")
    (folder / "_stores_b.csv").write_text("StoreID,Region\nS2,West\n")
    tables = Tables(spark, fresh_dir(spark, "test-landing-stream"))
    checkpoint = fresh_dir(spark, "test-landing-stream-ck")
    jobs.stream_landing(spark, str(root), tables, checkpoint).awaitTermination()
    assert [r.StoreID for r in tables.read("bronze/stores_raw").collect()] == ["S2"]
    (folder / "stores_a.csv.gz").write_bytes(gzip.compress(b"StoreID,Region\nS1,East\n"))
    jobs.stream_landing(spark, str(root), tables, checkpoint).awaitTermination()
    assert sorted(r.StoreID for r in tables.read("bronze/stores_raw").collect()) == ["S1", "S2"]


def test_hidden_files_and_folders_are_not_lost(spark):
    root = Path(tempfile.mkdtemp(prefix="strata-landing-"))
    day = root / "lake/landing/day_1"
    (day / "_late").mkdir(parents=True)
    (day / "stores_a.csv").write_text("StoreID,Region\nS1,East\n")
    (day / "_stores_b.csv").write_text("StoreID,Region\nS2,West\n")
    (day / "_late/stores_c.csv").write_text("StoreID,Region\nS3,North\n")
    tables = Tables(spark, fresh_dir(spark, "test-hidden"))
    history_checkpoint, landing_checkpoint = fresh_dir(spark, "test-hidden-ck"), fresh_dir(spark, "test-hidden-ck")
    for _ in range(2):
        jobs.stream_file_history(spark, str(root), tables, "history", STORES, history_checkpoint).awaitTermination()
        jobs.stream_landing(spark, str(root), tables, landing_checkpoint).awaitTermination()
        assert sorted(r.StoreID for r in read_history(tables, "history").collect()) == ["S1", "S2", "S3"]
        assert sorted(r.StoreID for r in tables.read("bronze/stores_raw").collect()) == ["S1", "S2", "S3"]
    assert tables.read("history__hidden_files").count() == 2
