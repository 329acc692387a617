"""Approximate reports stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from strata.plans import queries as q


def test_distinct_customers_within_five_percent(spark, sf_dir):
    approx = q.approx_distinct_customers_daily(spark, sf_dir)
    exact = q.sales_fact(spark, sf_dir).groupBy("Date", "Region").agg(F.countDistinct("CustomerID").alias("exact"))
    cond = approx["Date"].eqNullSafe(exact["Date"]) & approx["Region"].eqNullSafe(exact["Region"])
    rows = approx.join(exact, cond).select("customers", "exact").collect()
    assert len(rows) == exact.count()
    for r in rows:
        allowed = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.customers - r.exact) <= allowed


def test_percentiles_have_the_right_rank(spark, sf_dir):
    approx = {r.Region: r for r in q.approx_net_sales_percentiles(spark, sf_dir).collect()}
    sales = q.sales_fact(spark, sf_dir).where(F.col("NetSalesAmount").isNotNull())
    for region, r in approx.items():
        values = sorted(x[0] for x in sales.where(F.col("Region").eqNullSafe(F.lit(region))).select("NetSalesAmount").collect())
        n = len(values)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = math.floor(n * (p - 0.01)), math.ceil(n * (p + 0.01))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(lo <= k <= hi for k in ranks), (region, p)
