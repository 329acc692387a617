"""Reference SQL (DuckDB dialect) stating what the reports in :mod:`strata.plans.queries` return.

Each constant is a self-contained query over views named like the delivered tables
(``customers_raw``, ``products_raw``, ``stores_raw``, ``transactions_raw``,
``landing_files``).  Tests run them with DuckDB and compare with the Spark results.
Ties that the reports may break either way are broken here the same way the Spark
operators break them, so results compare row for row.
"""

from __future__ import annotations


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


def _double(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS INTEGER) END"


_LINEAGE = "snapshot_batch, ingestion_ts, source_file_path, source_file_name"

CONFORM_CUSTOMERS_SQL = f"""
SELECT CustomerID, FirstName, LastName, Gender, {_date('BirthDate')} AS BirthDate, City,
       {_date('JoinDate')} AS JoinDate, {_LINEAGE}
FROM customers_raw"""

CONFORM_PRODUCTS_SQL = f"""
SELECT ProductID, ProductName, Category, SubCategory, {_double('UnitPrice')} AS UnitPrice,
       {_double('CostPrice')} AS CostPrice, {_LINEAGE}
FROM products_raw"""

CONFORM_STORES_SQL = f"""
SELECT StoreID, StoreName, City, Region, {_LINEAGE}
FROM stores_raw"""

CONFORM_TRANSACTIONS_SQL = f"""
SELECT TransactionID, {_date('Date')} AS Date, CustomerID, ProductID, StoreID, {_int('Quantity')} AS Quantity,
       {_double('Discount')} AS Discount, PaymentMethod, {_LINEAGE}
FROM transactions_raw"""


def _reject(entity: str, table: str, key: str, column: str, parsed: str) -> str:
    return (
        f"SELECT '{entity}' AS entity, {key} AS key_value, '{column}' AS column_name, {column} AS raw_value, "
        f"source_file_path, ingestion_ts FROM {table} WHERE {column} IS NOT NULL AND ({parsed}) IS NULL"
    )


CONFORM_REJECTS_SQL = "\nUNION ALL\n".join(
    [
        _reject("customers", "customers_raw", "CustomerID", "BirthDate", _date("BirthDate")),
        _reject("customers", "customers_raw", "CustomerID", "JoinDate", _date("JoinDate")),
        _reject("products", "products_raw", "ProductID", "UnitPrice", _double("UnitPrice")),
        _reject("products", "products_raw", "ProductID", "CostPrice", _double("CostPrice")),
        _reject("transactions", "transactions_raw", "TransactionID", "Date", _date("Date")),
        _reject("transactions", "transactions_raw", "TransactionID", "Quantity", _int("Quantity")),
        _reject("transactions", "transactions_raw", "TransactionID", "Discount", _double("Discount")),
    ]
)


REJECTS_BY_FILE_SQL = f"""
SELECT entity, source_file_path, column_name, count(*) AS rejected_values,
       count(DISTINCT key_value) AS distinct_keys, min(ingestion_ts) AS first_loaded
FROM ({CONFORM_REJECTS_SQL}) GROUP BY ALL"""


def _hash(cols: list[str]) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
    return f"sha256(concat_ws('||', {parts}))"


_CUSTOMER_ATTRS = ["FirstName", "LastName", "Gender", "BirthDate", "City", "JoinDate"]
_PRODUCT_ATTRS = ["ProductName", "Category", "SubCategory", "UnitPrice", "CostPrice"]
_STORE_ATTRS = ["StoreName", "City", "Region"]
_TRANSACTION_ATTRS = ["Date", "CustomerID", "ProductID", "StoreID", "Quantity", "Discount", "PaymentMethod"]

CUSTOMER_HASH_SQL = f"SELECT *, {_hash(_CUSTOMER_ATTRS)} AS record_hash FROM ({CONFORM_CUSTOMERS_SQL})"
PRODUCT_HASH_SQL = f"SELECT *, {_hash(_PRODUCT_ATTRS)} AS record_hash FROM ({CONFORM_PRODUCTS_SQL})"
STORE_HASH_SQL = f"SELECT *, {_hash(_STORE_ATTRS)} AS record_hash FROM ({CONFORM_STORES_SQL})"


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _latest(source: str, partition: str, tie: list[str]) -> str:
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {partition} "
        f"ORDER BY ingestion_ts DESC NULLS LAST, {_desc(tie)}) AS rn FROM ({source})) WHERE rn = 1"
    )


DEDUP_TRANSACTIONS_SQL = _latest(CONFORM_TRANSACTIONS_SQL, "TransactionID", _TRANSACTION_ATTRS + ["source_file_path"])
CUSTOMER_DEDUP_KEY_HASH_SQL = _latest(CUSTOMER_HASH_SQL, "CustomerID, record_hash", _CUSTOMER_ATTRS + ["source_file_path"])
PRODUCT_DEDUP_KEY_HASH_SQL = _latest(PRODUCT_HASH_SQL, "ProductID, record_hash", _PRODUCT_ATTRS + ["source_file_path"])
STORE_DEDUP_KEY_HASH_SQL = _latest(STORE_HASH_SQL, "StoreID, record_hash", _STORE_ATTRS + ["source_file_path"])


def _scd2(source: str, key: str, attrs: list[str]) -> str:
    cols = ", ".join(attrs)
    changed = " OR ".join(f"{a} IS DISTINCT FROM LAG({a}) OVER w" for a in attrs)
    return f"""
WITH obs AS (
  SELECT {key}, ingestion_ts, {cols} FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY {key}, ingestion_ts ORDER BY {_desc(attrs)}) AS rn
    FROM ({source})) WHERE rn = 1
), chg AS (
  SELECT *, ROW_NUMBER() OVER w AS pos, ({changed}) AS changed
  FROM obs WINDOW w AS (PARTITION BY {key} ORDER BY ingestion_ts)
)
SELECT {key}, {cols}, ingestion_ts AS __START_AT,
       LEAD(ingestion_ts) OVER (PARTITION BY {key} ORDER BY ingestion_ts) AS __END_AT
FROM chg WHERE pos = 1 OR changed"""


SCD2_CUSTOMERS_SQL = _scd2(CONFORM_CUSTOMERS_SQL, "CustomerID", _CUSTOMER_ATTRS)
SCD2_PRODUCTS_SQL = _scd2(CONFORM_PRODUCTS_SQL, "ProductID", _PRODUCT_ATTRS)
SCD2_STORES_SQL = _scd2(CONFORM_STORES_SQL, "StoreID", _STORE_ATTRS)

CURRENT_CUSTOMERS_SQL = f"SELECT * FROM ({SCD2_CUSTOMERS_SQL}) WHERE __END_AT IS NULL"
CURRENT_PRODUCTS_SQL = f"SELECT * FROM ({SCD2_PRODUCTS_SQL}) WHERE __END_AT IS NULL"
CURRENT_STORES_SQL = f"SELECT * FROM ({SCD2_STORES_SQL}) WHERE __END_AT IS NULL"

CUSTOMERS_AS_OF_SQL = f"""
SELECT * FROM ({SCD2_CUSTOMERS_SQL})
WHERE __START_AT <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
  AND (__END_AT IS NULL OR TIMESTAMPTZ '2026-03-09 00:00:00+00' < __END_AT)"""

SALES_FACT_SQL = f"""
SELECT t.TransactionID, t.Date, t.CustomerID, t.ProductID, t.StoreID, s.Region, t.Quantity, p.UnitPrice,
       t.Discount, t.PaymentMethod, t.Quantity * p.UnitPrice AS GrossSalesAmount,
       t.Quantity * p.UnitPrice - coalesce(t.Discount, 0.0) AS NetSalesAmount
FROM ({DEDUP_TRANSACTIONS_SQL}) t
LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON t.ProductID = p.ProductID
LEFT JOIN ({CURRENT_STORES_SQL}) s ON t.StoreID = s.StoreID"""

SALES_FACT_AS_OF_SQL = f"""
SELECT t.TransactionID, t.Date, t.CustomerID, t.ProductID, t.StoreID, s.Region, t.Quantity, p.UnitPrice,
       t.Discount, t.PaymentMethod, t.Quantity * p.UnitPrice AS GrossSalesAmount,
       t.Quantity * p.UnitPrice - coalesce(t.Discount, 0.0) AS NetSalesAmount
FROM ({DEDUP_TRANSACTIONS_SQL}) t
LEFT JOIN ({SCD2_PRODUCTS_SQL}) p ON t.ProductID = p.ProductID AND p.__START_AT <= t.ingestion_ts
     AND (p.__END_AT IS NULL OR t.ingestion_ts < p.__END_AT)
LEFT JOIN ({SCD2_STORES_SQL}) s ON t.StoreID = s.StoreID AND s.__START_AT <= t.ingestion_ts
     AND (s.__END_AT IS NULL OR t.ingestion_ts < s.__END_AT)"""

DAILY_REGION_SALES_SQL = f"""
SELECT Date, Region, sum(NetSalesAmount) AS TotalSales FROM ({SALES_FACT_SQL}) GROUP BY Date, Region"""

REGION_HIGHEST_SALES_SQL = f"""
SELECT Date, Region, TotalSales FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY Date ORDER BY TotalSales DESC NULLS LAST, Region ASC NULLS FIRST) AS rn
  FROM ({DAILY_REGION_SALES_SQL})) WHERE rn = 1"""

DAILY_PAYMENT_TOTALS_SQL = f"""
SELECT Date, Region, PaymentMethod, count(*) AS PaymentCount, sum(NetSalesAmount) AS TotalSales
FROM ({SALES_FACT_SQL}) GROUP BY Date, Region, PaymentMethod"""

PAYMENT_PREFERENCE_SQL = f"""
SELECT Date, Region, PaymentMethod, PaymentCount, TotalSales FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY Date, Region ORDER BY PaymentCount DESC,
         TotalSales DESC NULLS LAST, PaymentMethod ASC NULLS FIRST) AS rn
  FROM ({DAILY_PAYMENT_TOTALS_SQL})) WHERE rn = 1"""

SALES_RESTATEMENT_BY_DAY_SQL = f"""
WITH c AS (SELECT Date, Region, sum(NetSalesAmount) AS total FROM ({SALES_FACT_SQL}) GROUP BY ALL),
     o AS (SELECT Date, Region, sum(NetSalesAmount) AS total FROM ({SALES_FACT_AS_OF_SQL}) GROUP BY ALL)
SELECT coalesce(c.Date, o.Date) AS Date, coalesce(c.Region, o.Region) AS Region,
       c.total AS current_total, o.total AS as_of_total,
       coalesce(c.total, 0.0) - coalesce(o.total, 0.0) AS difference
FROM c FULL OUTER JOIN o ON c.Date IS NOT DISTINCT FROM o.Date AND c.Region IS NOT DISTINCT FROM o.Region"""

ORPHAN_TRANSACTIONS_SQL = f"""
SELECT t.TransactionID, t.ProductID, t.StoreID, p.ProductID IS NULL AS missing_product,
       s.StoreID IS NULL AS missing_store
FROM ({DEDUP_TRANSACTIONS_SQL}) t
LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON t.ProductID = p.ProductID
LEFT JOIN ({CURRENT_STORES_SQL}) s ON t.StoreID = s.StoreID
WHERE p.ProductID IS NULL OR s.StoreID IS NULL"""

_TX_VALUES = "struct_pack(" + ", ".join(_TRANSACTION_ATTRS) + ")"

DUPLICATE_TRANSACTIONS_REPORT_SQL = f"""
WITH c AS (SELECT *, {_TX_VALUES} AS v FROM ({CONFORM_TRANSACTIONS_SQL})),
     m AS (SELECT TransactionID, max(ingestion_ts) AS mx FROM c GROUP BY TransactionID),
     g AS (SELECT TransactionID, count(*) AS row_count, count(DISTINCT source_file_path) AS file_count,
                  count(DISTINCT ingestion_ts) AS load_count, count(DISTINCT v) > 1 AS conflicting
           FROM c GROUP BY TransactionID HAVING count(*) > 1),
     t AS (SELECT c.TransactionID, count(*) > 1 AND count(DISTINCT c.v) > 1 AS tied_latest
           FROM c JOIN m ON c.TransactionID IS NOT DISTINCT FROM m.TransactionID AND c.ingestion_ts = m.mx
           GROUP BY c.TransactionID)
SELECT g.TransactionID, g.row_count, g.file_count, g.load_count, g.conflicting, t.tied_latest
FROM g JOIN t ON g.TransactionID IS NOT DISTINCT FROM t.TransactionID"""

_LOADED = """
SELECT DISTINCT entity_name AS entity, source_file_path AS file_path, snapshot_batch, ingestion_ts FROM (
  SELECT entity_name, source_file_path, snapshot_batch, ingestion_ts FROM customers_raw UNION ALL
  SELECT entity_name, source_file_path, snapshot_batch, ingestion_ts FROM products_raw UNION ALL
  SELECT entity_name, source_file_path, snapshot_batch, ingestion_ts FROM stores_raw UNION ALL
  SELECT entity_name, source_file_path, snapshot_batch, ingestion_ts FROM transactions_raw)"""

LATE_LOADED_FILES_SQL = f"""
WITH f AS (SELECT *, CAST(regexp_extract(snapshot_batch, '^day_([0-9]+)$', 1) AS HUGEINT) AS n
           FROM ({_LOADED}) WHERE regexp_full_match(snapshot_batch, 'day_[0-9]+'))
SELECT a.entity, a.file_path, a.snapshot_batch, a.ingestion_ts, count(*) AS overtaken_by
FROM f a JOIN f b ON a.entity = b.entity AND b.n > a.n AND b.ingestion_ts < a.ingestion_ts
GROUP BY a.entity, a.file_path, a.snapshot_batch, a.ingestion_ts"""

_ORDER = (
    "CASE WHEN regexp_full_match(snapshot_batch, 'day_[0-9]+') THEN 0 ELSE 1 END, "
    "TRY_CAST(regexp_extract(snapshot_batch, '^day_([0-9]+)$', 1) AS HUGEINT), snapshot_batch"
)

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH l AS (SELECT DISTINCT entity, file_path, snapshot_batch FROM ({_LOADED})),
     f AS (SELECT l.entity, l.file_path, l.snapshot_batch, lf.header_line
           FROM landing_files lf JOIN l ON lf.file_path = l.file_path)
SELECT entity, header_line, count(DISTINCT file_path) AS file_count,
       len(string_split(header_line, ',')) AS column_count,
       first(snapshot_batch ORDER BY {_ORDER}) AS first_batch,
       last(snapshot_batch ORDER BY {_ORDER}) AS last_batch
FROM f GROUP BY entity, header_line"""


def _summary(entity: str, history_sql: str, key: str) -> str:
    return f"""
SELECT '{entity}' AS entity, count(*) AS key_count, sum(versions) AS version_count, sum(open) AS open_count,
       count(*) FILTER (WHERE versions > 1) AS changed_keys, count(*) FILTER (WHERE bad OR open <> 1) AS bad_keys
FROM (
  SELECT {key}, count(*) AS versions, count(*) FILTER (WHERE __END_AT IS NULL) AS open, bool_or(bad) AS bad
  FROM (
    SELECT {key}, __START_AT, __END_AT,
      (__END_AT IS NOT NULL AND (nxt IS NULL OR __END_AT <> nxt)) OR (__END_AT IS NULL AND nxt IS NOT NULL)
      OR (__END_AT IS NOT NULL AND __END_AT <= __START_AT) AS bad
    FROM (SELECT *, LEAD(__START_AT) OVER (PARTITION BY {key} ORDER BY __START_AT) AS nxt FROM ({history_sql})))
  GROUP BY {key})"""


SCD2_VERSION_SUMMARY_SQL = "\nUNION ALL\n".join(
    [
        _summary("customers", SCD2_CUSTOMERS_SQL, "CustomerID"),
        _summary("products", SCD2_PRODUCTS_SQL, "ProductID"),
        _summary("stores", SCD2_STORES_SQL, "StoreID"),
    ]
)


def _changes(entity: str, history_sql: str, key: str) -> str:
    return f"""
SELECT '{entity}' AS entity, CAST(timezone('UTC', __START_AT) AS DATE) AS load_date,
       count(*) FILTER (WHERE first) AS new_keys, count(*) FILTER (WHERE NOT first) AS changed_keys
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY __START_AT) = 1 AS first FROM ({history_sql}))
GROUP BY ALL"""


HISTORY_CHANGES_BY_DAY_SQL = "\nUNION ALL\n".join(
    [
        _changes("customers", SCD2_CUSTOMERS_SQL, "CustomerID"),
        _changes("products", SCD2_PRODUCTS_SQL, "ProductID"),
        _changes("stores", SCD2_STORES_SQL, "StoreID"),
    ]
)

_ROUTE = """CASE WHEN contains(lower(file_name), 'customer') THEN 'customers'
     WHEN contains(lower(file_name), 'product') THEN 'products'
     WHEN contains(lower(file_name), 'store') THEN 'stores'
     WHEN contains(lower(file_name), 'transaction') THEN 'transactions' END"""

ROUTE_FILES_SQL = f"""
SELECT file_path, entity, entity || '_raw' AS target_table FROM (SELECT file_path, {_ROUTE} AS entity FROM landing_files)"""

SNAPSHOT_BATCH_LABEL_SQL = """
SELECT file_path, CASE WHEN contains(after, '/') THEN split_part(after, '/', 1) ELSE 'unknown' END AS snapshot_batch
FROM (SELECT file_path, string_split(file_path, '/landing/')[-1] AS after FROM landing_files)"""

UNLOADED_FILES_SQL = f"""
WITH r AS (SELECT file_path, {_ROUTE} AS entity FROM landing_files),
     l AS (SELECT 'customers' AS entity, source_file_path AS file_path FROM customers_raw UNION ALL
           SELECT 'products', source_file_path FROM products_raw UNION ALL
           SELECT 'stores', source_file_path FROM stores_raw UNION ALL
           SELECT 'transactions', source_file_path FROM transactions_raw)
SELECT r.file_path, r.entity FROM r
WHERE r.entity IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l WHERE l.entity = r.entity AND l.file_path = r.file_path)"""

# Row counts of the seven silver tables after a full refresh.
SILVER_TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("customers_source", CONFORM_CUSTOMERS_SQL),
        ("products_source", CONFORM_PRODUCTS_SQL),
        ("stores_source", CONFORM_STORES_SQL),
        ("transactions", DEDUP_TRANSACTIONS_SQL),
        ("customers_scd2", SCD2_CUSTOMERS_SQL),
        ("products_scd2", SCD2_PRODUCTS_SQL),
        ("stores_scd2", SCD2_STORES_SQL),
    ]
)

# Row counts of the six gold tables after a refresh.
GOLD_TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("customers_current", CURRENT_CUSTOMERS_SQL),
        ("products_current", CURRENT_PRODUCTS_SQL),
        ("stores_current", CURRENT_STORES_SQL),
        ("sales", SALES_FACT_SQL),
        ("region_highest_sales", REGION_HIGHEST_SALES_SQL),
        ("payment_preference", PAYMENT_PREFERENCE_SQL),
    ]
)

CUSTOMER_VALUE_REPORT_SQL = f"""
WITH s AS (SELECT CustomerID, count(*) AS n, sum(NetSalesAmount) AS total, min(Date) AS a, max(Date) AS z FROM ({SALES_FACT_SQL}) GROUP BY ALL),
     c AS ({CURRENT_CUSTOMERS_SQL}),
     k AS (SELECT CustomerID FROM s UNION SELECT CustomerID FROM c)
SELECT k.CustomerID, c.CustomerID IS NOT NULL AS known, c.City, coalesce(s.n, 0) AS purchases, s.total AS TotalSales, s.a AS first_sale, s.z AS last_sale
FROM k LEFT JOIN s ON s.CustomerID IS NOT DISTINCT FROM k.CustomerID LEFT JOIN c ON c.CustomerID = k.CustomerID"""


def _daily_totals_before(instant: str) -> str:
    """Daily regional totals over the rows loaded before an instant."""
    sql = DAILY_REGION_SALES_SQL
    for table in ("transactions_raw", "products_raw", "stores_raw"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE ingestion_ts < TIMESTAMPTZ '{instant} 00:00:00+00')")
    return sql


_STEPS = ("2026-03-10", "2026-03-12", "2026-03-16", "9999-01-01")
GOLD_INCREMENTAL_REFRESH_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({step} AS INTEGER) AS step, coalesce(a.Date, b.Date) AS Date, coalesce(a.Region, b.Region) AS Region,
       b.TotalSales AS total_before, a.TotalSales AS total_after
FROM (SELECT 1 AS now, * FROM ({_daily_totals_before(_STEPS[step])})) a
FULL JOIN (SELECT 1 AS past, * FROM ({_daily_totals_before(_STEPS[step - 1])})) b
  ON a.Date IS NOT DISTINCT FROM b.Date AND a.Region IS NOT DISTINCT FROM b.Region
WHERE now IS NULL OR past IS NULL OR (a.TotalSales IS NULL) != (b.TotalSales IS NULL) OR abs(a.TotalSales - b.TotalSales) > 1e-6"""
    for step in (1, 2, 3)
)
