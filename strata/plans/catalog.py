"""Stored tables under names in SQL: one database per layer, for example ``gold.sales``.

A name is a view of the folders that make up its table at the time, so it is moved after each refresh.
Replacing a view is a single step: a query sees a table as it was or as it is, never half of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.bronze import raw_name
from strata.plans.gold import EMPTY, gold_name
from strata.plans.histories import GENERATION
from strata.plans.layers import GOLD_TABLES
from strata.plans.silver import QUARANTINE_TABLE, TIE_BREAK, silver_name
from strata.sources.tables import Tables
from strata.spec import DIMENSIONS, END_AT, RETAIL_ENTITIES, START_AT, TRANSACTIONS, EntitySpec


def _history(stored: str, spec: EntitySpec) -> str:
    columns = ", ".join((spec.key, *spec.attributes, START_AT, END_AT))
    newest = f"SELECT *, max({GENERATION}) OVER (PARTITION BY {spec.key}) AS __newest FROM ({stored})"
    return f"SELECT {columns} FROM ({newest}) WHERE {GENERATION} = __newest AND {START_AT} IS NOT NULL"


def _latest(stored: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("ingestion_ts", *TIE_BREAK))
    ranked = f"SELECT *, row_number() OVER (PARTITION BY {TRANSACTIONS.key} ORDER BY {order}) AS __rank FROM ({stored})"
    return f"SELECT * EXCEPT (__rank) FROM ({ranked}) WHERE __rank = 1"


def name_tables(tables: Tables, database: str = "{layer}") -> list[str]:
    """Give every stored table its name in SQL, or move the name to the table's present rows.

    ``database`` names the database of a layer.  Besides the stored tables, the silver layer has the current
    rows of each dimension, such as ``silver.customers_current``.  Returns the names.
    """
    stored = lambda name: f"SELECT * FROM parquet.`{tables.pattern(name)}` WITH ('mergeSchema' = 'true')"
    views = {raw_name(s): stored for s in RETAIL_ENTITIES} | {gold_name(t): stored for t in GOLD_TABLES}
    views[silver_name(QUARANTINE_TABLE)] = stored
    views[silver_name(TRANSACTIONS.name)] = lambda name: _latest(stored(name))
    found = {name: view(name) for name, view in views.items() if tables.exists(name)}
    for name in set(found) & {gold_name(t) for t in GOLD_TABLES}:
        if GENERATION in tables.read(name).columns:
            newest = f"SELECT *, max({GENERATION}) OVER (PARTITION BY Date) AS __newest FROM ({found[name]})"
            found[name] = f"SELECT * EXCEPT ({GENERATION}, {EMPTY}, __newest) FROM ({newest}) WHERE {GENERATION} = __newest AND NOT {EMPTY}"
    for spec in DIMENSIONS:
        source, history = silver_name(f"{spec.name}_source"), silver_name(f"{spec.name}_scd2")
        if tables.exists(source):
            found[source] = stored(source)
        if tables.exists(history):
            found[history] = _history(stored(history), spec)
            present = f"SELECT * EXCEPT ({START_AT}, {END_AT}) FROM ({found[history]}) WHERE {END_AT} IS NULL"
            found[silver_name(f"{spec.name}_current")] = present
    named = []
    for name, query in found.items():
        layer, table = name.split("/")
        place = database.format(layer=layer)
        tables.spark.sql(f"CREATE DATABASE IF NOT EXISTS {place}")
        tables.spark.sql(f"CREATE OR REPLACE VIEW {place}.{table} AS {query}")
        named.append(f"{place}.{table}")
    return named


CUSTOMER_VALUE = """
WITH bought AS (
  SELECT CustomerID, count(*) AS purchases, sum(NetSalesAmount) AS TotalSales, min(Date) AS first_sale, max(Date) AS last_sale
  FROM IDENTIFIER(:sales) GROUP BY CustomerID)
SELECT coalesce(b.CustomerID, c.CustomerID) AS CustomerID, c.CustomerID IS NOT NULL AS known,
       CASE WHEN c.CustomerID IS NOT NULL THEN c.City END AS City, coalesce(b.purchases, 0) AS purchases,
       b.TotalSales, b.first_sale, b.last_sale
FROM bought b FULL JOIN IDENTIFIER(:customers) c ON b.CustomerID <=> c.CustomerID"""


def customer_value(spark: SparkSession, sales: str = "gold.sales", customers: str = "silver.customers_current") -> DataFrame:
    """What each customer bought, asked of named tables: purchases, net sales, first and last sale.

    Customers who never bought have no purchases; unknown IDs and sales without one have no city.
    """
    return spark.sql(CUSTOMER_VALUE, {"sales": sales, "customers": customers})
