"""Joins on popular keys give the plain join's rows, without one task that gets most of them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.popular import PopularKeys, look_up, popular_keys
from strata.operators.sales import sales_fact


@pytest.fixture
def shuffled_joins(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _rows(spark, count=40_000):
    """Half of all rows sell P0, a quarter no known product, the rest 5,000 others."""
    product = F.expr("CASE WHEN id % 2 = 0 THEN 'P0' WHEN id % 4 = 1 THEN NULL ELSE concat('P', id % 20000) END")
    return spark.range(count).select(F.concat(F.lit("T"), "id").alias("TransactionID"), product.alias("ProductID"))


def test_popular_keys_are_found(spark):
    found = popular_keys(_rows(spark), ["ProductID", "TransactionID"])
    assert found.values == {"ProductID": ["P0"], "TransactionID": []}
    assert 400 <= found.pieces["ProductID"] <= 600
    assert popular_keys(_rows(spark).limit(0), ["ProductID"]).values == {"ProductID": []}
    assert popular_keys(_rows(spark), []) == PopularKeys()


def test_no_task_gets_most_rows_of_a_popular_key(spark, shuffled_joins):
    rows = _rows(spark)
    prices = spark.range(0, 20_000, 2).select(F.concat(F.lit("P"), "id").alias("ProductID"), F.col("id").cast("double").alias("UnitPrice"))
    largest = {}
    for name, popular in (("plain", None), ("spread", popular_keys(rows, ["ProductID"]))):
        joined = look_up(rows, prices, "ProductID", "UnitPrice", popular, "TransactionID")
        tasks = joined.where("ProductID = 'P0' OR ProductID IS NULL").groupBy(F.spark_partition_id().alias("task"), "ProductID").count().collect()
        largest[name] = max(r["count"] for r in tasks)
        assert Counter(map(tuple, joined.collect())) == Counter(
            (r.TransactionID, r.ProductID, float(r.ProductID[1:]) if r.ProductID and int(r.ProductID[1:]) % 2 == 0 else None) for r in rows.collect()
        )
    assert largest["plain"] == 20_000 and largest["spread"] < 20_000 / 4
