"""Operator cases on small hand-built rows: routing, batch labels, typing, hashing,
de-duplication, history and the gold reports.  All names and values are made up for
the tests."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from strata.functions.parse import parse_date, parse_double, parse_int
from strata.functions.paths import route, snapshot_batch
from strata.operators.conform import conform, rejects, with_record_hash
from strata.operators.history import as_of, current, scd2
from strata.operators.sales import payment_preference, region_highest_sales, sales_fact
from strata.plans.layers import dedup_key_hash, dedup_latest
from strata.spec import PRODUCTS, RETAIL_ENTITIES, STORES, TRANSACTIONS


def ts(day, hour=5):
    return dt.datetime(2026, 3, day, hour, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(
    "name,entity",
    [
        ("retail_sales_dataset_Customers.csv", "customers"),
        ("Retail_Sales_Dataset_PRODUCTS.csv", "products"),
        ("employee_master.csv", None),
        ("customer_transactions.csv", "customers"),
        ("restore.log", "stores"),
        ("TRANSACTIONS_1.CSV", "transactions"),
    ],
)
def test_route(spark, name, entity):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(route(F.col("n"), RETAIL_ENTITIES)).first()[0] == entity


@pytest.mark.parametrize(
    "path,batch",
    [
        ("/mnt/lake/landing/day2/f.csv", "day2"),
        ("/mnt/lake/landing/2026-03-16/f.csv", "2026-03-16"),
        ("/mnt/lake/landing/f.csv", "unknown"),
        ("/landing/d/e/f.csv", "d"),
        ("/landing/landing/f.csv", "landing"),
        ("/landing/a/landing/b/f.csv", "b"),
        ("/x/y.csv", ""),
        ("y.csv", "unknown"),
        ("/mnt/lake/landing/day_8/manual upload/f.csv", "day_8"),
    ],
)
def test_snapshot_batch(spark, path, batch):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(snapshot_batch(F.col("p"))).first()[0] == batch


def test_parsers(spark):
    rows = [("2026-03-15", "12.50", " 3"), ("15/03/2026", "N/A", "2.0"), ("2026-02-30", "1d", "-1"),
            (None, " 7 ", "2147483648"), ("2026-3-1", "NaN", "+4")]
    df = spark.createDataFrame(rows, "d string, x string, i string")
    got = df.select(parse_date(F.col("d")), parse_double(F.col("x")), parse_int(F.col("i"))).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2026, 3, 15), 12.5, 3),
        (None, None, None),
        (None, None, -1),
        (None, 7.0, None),
        (None, None, 4),
    ]


RAW_PRODUCT = (
    "ProductID string, ProductName string, Category string, SubCategory string, UnitPrice string, "
    "CostPrice string, source_file_path string, source_file_name string, snapshot_batch string, "
    "ingestion_ts timestamp, entity_name string"
)


def test_conform_and_rejects(spark):
    raw = spark.createDataFrame(
        [("P1", "Mug", "Home", None, "12.5", "abc", "/l/day_1/p.csv", "p.csv", "day_1", ts(2), "products")],
        RAW_PRODUCT,
    )
    row = conform(raw, PRODUCTS).first()
    assert (row.UnitPrice, row.CostPrice) == (12.5, None)
    assert "entity_name" not in conform(raw, PRODUCTS).columns
    bad = rejects(raw, PRODUCTS).collect()
    assert [(r.entity, r.key_value, r.column_name, r.raw_value) for r in bad] == [("products", "P1", "CostPrice", "abc")]


def test_record_hash_rules(spark):
    df = spark.createDataFrame(
        [("S1", "A", "B", None), ("S2", "A", "B", ""), ("S3", "A", "B", "West"), ("S4", "A", "B", "West ")],
        "StoreID string, StoreName string, City string, Region string",
    )
    h = {r.StoreID: r.record_hash for r in with_record_hash(df, STORES).collect()}
    assert h["S1"] == h["S2"] == hashlib.sha256(b"A||B||").hexdigest()
    assert h["S3"] == hashlib.sha256(b"A||B||West").hexdigest()
    assert h["S3"] != h["S4"]


TX = (
    "TransactionID string, Date date, CustomerID string, ProductID string, StoreID string, Quantity int, "
    "Discount double, PaymentMethod string, snapshot_batch string, ingestion_ts timestamp, "
    "source_file_path string, source_file_name string"
)


def test_dedup_latest_load_wins_and_ties_repeat(spark):
    rows = [
        ("T1", None, "C", "P", "S", 1, None, "Card", "day_1", ts(2), "/a", "a"),
        ("T1", None, "C", "P", "S", 2, None, "Card", "day_2", ts(3), "/b", "b"),
        ("T2", None, "C", "P", "S", 5, None, "Card", "day_1", ts(2), "/a", "a"),
        ("T2", None, "C", "P", "S", 6, None, "Cash", "day_1", ts(2), "/a", "a"),
        (None, None, "C", "P", "S", 7, None, "Card", "day_1", ts(2), "/a", "a"),
        (None, None, "C", "P", "S", 8, None, "Card", "day_1", ts(3), "/a", "a"),
    ]
    df = spark.createDataFrame(rows, TX)
    first = {r.TransactionID: r.Quantity for r in dedup_latest(df).collect()}
    again = {r.TransactionID: r.Quantity for r in dedup_latest(df.repartition(3)).collect()}
    assert first == again
    assert first["T1"] == 2 and first[None] == 8 and first["T2"] in (5, 6)


STORE_ROWS = "StoreID string, StoreName string, City string, Region string, ingestion_ts timestamp"


def _hist(spark, rows):
    return scd2(spark.createDataFrame(rows, STORE_ROWS), "StoreID", STORES.attributes).orderBy("StoreID", "__START_AT")


def test_history_versions(spark):
    rows = [
        ("S1", "n", "c", "A", ts(1)), ("S1", "n", "c", "A", ts(2)),  # unchanged re-delivery
        ("S2", "n", "c", "A", ts(1)), ("S2", "n", "c", "B", ts(2)), ("S2", "n", "c", "A", ts(3)),  # A, B, A
        ("S3", "n", "c", None, ts(1)), ("S3", "n", "c", "", ts(2)),  # null then empty text
        ("S4", "n", "c", "A", ts(1)),  # absent later: stays open
        (None, "n", "c", "A", ts(1)), (None, "n", "c", "A", ts(2)),  # null keys are one key
    ]
    got = [(r.StoreID, r.Region, r["__START_AT"].day, r["__END_AT"].day if r["__END_AT"] else None) for r in _hist(spark, rows).collect()]
    assert got == [
        (None, "A", 1, None),
        ("S1", "A", 1, None),
        ("S2", "A", 1, 2), ("S2", "B", 2, 3), ("S2", "A", 3, None),
        ("S3", None, 1, 2), ("S3", "", 2, None),
        ("S4", "A", 1, None),
    ]


def test_history_ties_count_once_and_late_rows_by_sequence(spark):
    rows = [("S1", "n", "c", "B", ts(2)), ("S1", "n", "c", "A", ts(1)), ("S1", "n", "c", "X", ts(3)),
            ("S1", "n", "c", "Y", ts(3))]
    got = [(r.Region, r["__START_AT"].day) for r in _hist(spark, rows).collect()]
    assert got[:2] == [("A", 1), ("B", 2)] and len(got) == 3 and got[2][1] == 3


def test_current_and_as_of(spark):
    h = _hist(spark, [("S2", "n", "c", "A", ts(1)), ("S2", "n", "c", "B", ts(3))])
    assert [r.Region for r in current(h).collect()] == ["B"]
    assert [r.Region for r in as_of(h, F.lit(ts(2))).collect()] == ["A"]
    assert as_of(h, F.lit(ts(1, 0))).count() == 0


def test_dedup_key_hash_keeps_b_and_last_a(spark):
    rows = [("S1", "n", "c", "A", ts(1), "/1", "1", "day_1"), ("S1", "n", "c", "B", ts(2), "/2", "2", "day_2"),
            ("S1", "n", "c", "A", ts(3), "/3", "3", "day_3")]
    df = spark.createDataFrame(rows, STORE_ROWS + ", source_file_path string, source_file_name string, snapshot_batch string")
    got = sorted((r.Region, r.ingestion_ts.day) for r in dedup_key_hash(df, STORES).collect())
    assert got == [("A", 3), ("B", 2)]


def _sales_inputs(spark, tx_rows):
    tx = spark.createDataFrame(
        [(f"T{i}", dt.date(2026, 3, 15), "C", p, s, q, d, "Card", "day_1", ts(2), "/a", "a") for i, (p, s, q, d) in enumerate(tx_rows)],
        TX,
    )
    prices = spark.createDataFrame([("P1", 10.0), ("P2", 5.0)], "ProductID string, UnitPrice double")
    regions = spark.createDataFrame([("S1", "West")], "StoreID string, Region string")
    return sales_fact(tx, prices, regions)


def test_sales_amounts(spark):
    rows = _sales_inputs(spark, [("P1", "S1", 2, 3.0), ("P2", "S1", 3, None), ("P9", "S1", 1, None),
                                 ("P1", "s1 ", 1, None), ("P2", "S1", 1, 9.0)]).orderBy("TransactionID").collect()
    assert (rows[0].GrossSalesAmount, rows[0].NetSalesAmount, rows[0].Region) == (20.0, 17.0, "West")
    assert (rows[1].GrossSalesAmount, rows[1].NetSalesAmount) == (15.0, 15.0)
    assert (rows[2].UnitPrice, rows[2].GrossSalesAmount, rows[2].NetSalesAmount) == (None, None, None)
    assert rows[3].Region is None
    assert rows[4].NetSalesAmount == -4.0


SALES = "Date date, Region string, NetSalesAmount double, PaymentMethod string"
D15, D16 = dt.date(2026, 3, 15), dt.date(2026, 3, 16)


def test_region_highest_sales(spark):
    s = spark.createDataFrame([(D15, "West", 30.0, "Card"), (D15, "East", 50.0, "Card"), (D16, "North", 20.0, "Card"),
                               (D16, "South", 10.0, "Card")], SALES)
    assert sorted(tuple(r) for r in region_highest_sales(s).collect()) == [(D15, "East", 50.0), (D16, "North", 20.0)]
    tie = spark.createDataFrame([(D15, "West", 50.0, "Card"), (D15, "East", 50.0, "Card"), (D16, None, 5.0, "Card"),
                                 (D16, "East", 5.0, "Card")], SALES)
    assert sorted(tuple(r) for r in region_highest_sales(tie).collect()) == [(D15, "East", 50.0), (D16, None, 5.0)]


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([("Card", 20.0), ("Card", 10.0), ("Cash", 40.0)], ("Card", 2, 30.0)),
        ([("Card", 20.0), ("Card", 10.0), ("Cash", 25.0), ("Cash", 10.0)], ("Cash", 2, 35.0)),
        ([("Card", 20.0), ("Card", 10.0), ("Cash", 15.0), ("Cash", 15.0)], ("Card", 2, 30.0)),
    ],
)
def test_payment_preference(spark, rows, expected):
    s = spark.createDataFrame([(D15, "West", amount, method) for method, amount in rows], SALES)
    got = payment_preference(s).collect()
    assert len(got) == 1 and (got[0].PaymentMethod, got[0].PaymentCount, got[0].TotalSales) == expected


def test_current_values_equal_open_versions(spark):
    from strata.operators.history import current_values

    rows = [("S1", "n", "c", "A", ts(1)), ("S1", "n", "c", "B", ts(3)), ("S1", "n", "c", "C", ts(3)),
            ("S2", "n", "c", None, ts(2)), (None, "n", "c", "Z", ts(2))]
    df = spark.createDataFrame(rows, STORE_ROWS)
    a = sorted(repr(tuple(r)) for r in current_values(df, "StoreID", STORES.attributes).collect())
    b = sorted(repr(tuple(r)[:4]) for r in current(scd2(df, "StoreID", STORES.attributes)).collect())
    assert a == b


def test_exact_sums_do_not_depend_on_order(spark):
    from strata.operators.sales import daily_region_sales

    amounts = [0.1] * 10 + [1e-3] * 7
    s = spark.createDataFrame([(D15, "West", a, "Card") for a in amounts], SALES)
    exact = daily_region_sales(s.repartition(5), scale=4).first().TotalSales
    assert exact == 1.007


def test_strict_parsing_raises(spark):
    from pyspark.errors import PySparkException

    from strata.functions.parse import parse_typed

    df = spark.createDataFrame([("abc",)], "x string")
    assert df.select(parse_typed(F.col("x"), "double")).first()[0] is None
    with pytest.raises((PySparkException, Exception)):
        df.select(parse_typed(F.col("x"), "double", on_error="raise")).collect()


def test_small_prices_are_hashed_as_plain_decimals(spark):
    from strata.functions.hashing import plain_number

    prices = {12.5: "12.5", 12.0: "12.0", 0.0005: "0.0005", -0.0000125: "-0.0000125", 0.001: "0.001", 0.0: "0.0", 1e7: "1.0E7"}
    rows = spark.createDataFrame([(p,) for p in prices], "price double").select("price", plain_number(F.col("price")).alias("text"))
    assert {r.price: r.text for r in rows.collect()} == prices


def test_dedup_shuffles_before_it_sorts(spark):
    """Sorting whole input splits first would take memory in proportion to them."""
    df = spark.createDataFrame([("T1", None, "C", "P", "S", 1, None, "Card", "day_1", ts(2), "/a", "a")], TX)
    above, _, below = dedup_latest(df)._jdf.queryExecution().sparkPlan().toString().partition("Exchange hashpartitioning")
    assert "WindowGroupLimit" in above and "WindowGroupLimit" not in below
