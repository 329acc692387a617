"""Gold: the sales fact and the daily regional and payment reports.

Amount rules: gross = Quantity x UnitPrice (null if either is null); net = gross minus
Discount, where Discount is an amount per line (not a rate) and a null Discount counts
as zero.  Net can be negative.  Dimension lookups are exact-text left joins, so an
unknown, lower-case or space-padded ID finds nothing and the row keeps null amounts or
a null region.

Join strategy is left to Spark: with adaptive execution on, a dimension side whose
measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast
at run time, a larger one is joined by sort-merge.  Nothing here forces a broadcast,
because dimensions grow with the data.  For large dimensions, give the popular keys of the
transactions (see ``strata.operators.popular``), so that no task gets all sales of a best-seller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.popular import PopularKeys, look_up
from strata.operators.ranking import top_per_group
from strata.spec import END_AT, START_AT


SALES_COLUMNS = (
    "TransactionID", "Date", "CustomerID", "ProductID", "StoreID", "Region",
    "Quantity", "UnitPrice", "Discount", "PaymentMethod", "GrossSalesAmount", "NetSalesAmount",
)


def _with_amounts(looked_up: DataFrame) -> DataFrame:
    gross = F.col("Quantity") * F.col("UnitPrice")
    net = gross - F.coalesce(F.col("Discount"), F.lit(0.0))
    return looked_up.withColumns({"GrossSalesAmount": gross, "NetSalesAmount": net})


def priced(transactions: DataFrame, current_products: DataFrame, current_stores: DataFrame, popular: PopularKeys | None = None) -> DataFrame:
    """``transactions`` with the current price and region and the amounts that follow.

    Each dimension must hold one row per key (a current view does); only the key and
    the looked-up column are read from it.  Sales of ``popular`` keys are spread over tasks.
    """
    found = look_up(transactions, current_products, "ProductID", "UnitPrice", popular, "TransactionID")
    return _with_amounts(look_up(found, current_stores, "StoreID", "Region", popular, "TransactionID"))


def priced_as_of(
    transactions: DataFrame, product_history: DataFrame, store_history: DataFrame, sequence_by: str = "ingestion_ts"
) -> DataFrame:
    """Like :func:`priced`, with the dimension version valid when the transaction loaded.

    A version matches when ``__START_AT <= ts < __END_AT`` (open end allowed).  The join
    is an equi-join on the key with the interval as an extra condition, so it shuffles
    on the key like the current-dimension join; a key has few versions, so the
    candidate pairs per transaction stay small.
    """
    ts = F.col(sequence_by)
    valid = (F.col("_from") <= ts) & (F.col("_to").isNull() | (ts < F.col("_to")))
    found = transactions
    for history, key, value in ((product_history, "ProductID", "UnitPrice"), (store_history, "StoreID", "Region")):
        versions = history.select(F.col(key).alias("_key"), value, F.col(START_AT).alias("_from"), F.col(END_AT).alias("_to"))
        found = found.join(versions, (F.col(key) == F.col("_key")) & valid, "left").drop("_key", "_from", "_to")
    return _with_amounts(found)


def sales_fact(transactions: DataFrame, current_products: DataFrame, current_stores: DataFrame, popular: PopularKeys | None = None) -> DataFrame:
    """De-duplicated transactions priced and placed with the current dimension rows."""
    return priced(transactions, current_products, current_stores, popular).select(*SALES_COLUMNS)


def sales_fact_as_of(transactions: DataFrame, product_history: DataFrame, store_history: DataFrame) -> DataFrame:
    """De-duplicated transactions priced and placed as the dimensions were when each loaded."""
    return priced_as_of(transactions, product_history, store_history).select(*SALES_COLUMNS)


def _total(amount: str, scale: int | None) -> Column:
    """Sum of a double column; with ``scale``, summed exactly as decimal(38, scale).

    A double sum depends on the order rows are added, which differs between runs and
    partitionings; the decimal sum does not.  NaN and infinity become null under the
    decimal cast, so exact sums are an option rather than the default.
    """
    if scale is None:
        return F.sum(amount)
    return F.sum(F.col(amount).cast(f"decimal(38,{scale})")).cast("double")


def daily_region_sales(sales: DataFrame, scale: int | None = None) -> DataFrame:
    """TotalSales = sum of net per (Date, Region); nulls are groups, null when all null."""
    return sales.groupBy("Date", "Region").agg(_total("NetSalesAmount", scale).alias("TotalSales"))


def region_highest_sales(sales: DataFrame, scale: int | None = None) -> DataFrame:
    """Per Date, the region with the greatest total; null totals last, then Region ascending."""
    totals = daily_region_sales(sales, scale)
    return top_per_group(totals, ["Date"], [F.col("TotalSales").desc_nulls_last(), F.col("Region").asc_nulls_first()])


def daily_payment_totals(sales: DataFrame, scale: int | None = None) -> DataFrame:
    """PaymentCount (all rows) and TotalSales per (Date, Region, PaymentMethod)."""
    return sales.groupBy("Date", "Region", "PaymentMethod").agg(
        F.count(F.lit(1)).alias("PaymentCount"), _total("NetSalesAmount", scale).alias("TotalSales")
    )


def preferred_payment(totals: DataFrame) -> DataFrame:
    """Top method per (Date, Region) from payment totals: count, then sales, then name."""
    return top_per_group(
        totals,
        ["Date", "Region"],
        [
            F.col("PaymentCount").desc_nulls_last(),
            F.col("TotalSales").desc_nulls_last(),
            F.col("PaymentMethod").asc_nulls_first(),
        ],
    ).select("Date", "Region", "PaymentMethod", "PaymentCount", "TotalSales")


def payment_preference(sales: DataFrame, scale: int | None = None) -> DataFrame:
    """Per Date and Region, the preferred payment method."""
    return preferred_payment(daily_payment_totals(sales, scale))


def restatement_by_day(
    transactions: DataFrame, current_products: DataFrame, current_stores: DataFrame, product_history: DataFrame, store_history: DataFrame
) -> DataFrame:
    """Daily regional totals under current and as-of-load dimensions, and their difference.

    The transactions are read once: each gets both prices and both regions, and counts in the
    group of either region, so one aggregate, combined map-side, gives both totals.
    """
    now = priced(transactions, current_products, current_stores).select(
        "Date", "ProductID", "StoreID", "Quantity", "Discount", "ingestion_ts",
        F.col("Region").alias("_region"), F.col("NetSalesAmount").alias("_net"),
    )
    none = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.col("_region").alias("Region"), F.col("_net").alias("now"), none.alias("then")),
        F.struct(F.col("Region").alias("Region"), none.alias("now"), F.col("NetSalesAmount").alias("then")),
    )
    each = priced_as_of(now, product_history, store_history).select("Date", F.inline(sides))
    totals = each.groupBy("Date", "Region").agg(F.sum("now").alias("current_total"), F.sum("then").alias("as_of_total"))
    difference = F.coalesce("current_total", F.lit(0.0)) - F.coalesce("as_of_total", F.lit(0.0))
    return totals.withColumn("difference", difference)


def customer_reach(sales: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null customers per (Date, Region), via HyperLogLog++.

    The sketch is a fixed-size partial aggregate, merged across map tasks, so its cost
    does not grow with the number of rows in a group.
    """
    return sales.groupBy("Date", "Region").agg(
        F.approx_count_distinct("CustomerID", rsd=relative_sd).alias("customers")
    )


def net_sales_percentiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of non-null net amounts per Region, plus the exact count.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a region with a
    large share of the rows is summarised map-side instead of being sorted on one task.
    Rank error is at most n / accuracy.
    """
    q = F.percentile_approx("NetSalesAmount", [0.5, 0.9, 0.99], accuracy)
    return (
        sales.where(F.col("NetSalesAmount").isNotNull())
        .groupBy("Region")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "Region",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
