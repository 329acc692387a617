"""Ready-to-run reports over a folder of delivered tables.

Each function takes a SparkSession and a folder holding the raw tables as Parquet
(``customers_raw.parquet`` ... ``transactions_raw.parquet`` and ``landing_files.parquet``,
the listing of the landing zone) and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.paths import route, snapshot_batch
from strata.operators import conform as conform_ops
from strata.operators import history as history_ops
from strata.operators import quality, sales
from strata.plans import layers
from strata.session import shared_dir
from strata.sources.tables import Tables
from strata.spec import CUSTOMERS, DIMENSIONS, PRODUCTS, RETAIL_ENTITIES, STORES, TRANSACTIONS, EntitySpec

# Instant at which customers_as_of reads the customer history.
CUSTOMERS_AS_OF_INSTANT = datetime(2026, 3, 9, 0, 0, 0, tzinfo=timezone.utc)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, specs=RETAIL_ENTITIES) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, data_dir, s.raw_table) for s in specs}


def reports_dir(spark: SparkSession) -> str:
    """Where this application publishes its reports; others that share the folder have their own."""
    return f"{shared_dir(spark)}/strata-reports-{spark.sparkContext.applicationId}"


def _published(df: DataFrame, name: str) -> DataFrame:
    """``df`` published as the table ``name`` below the application's own reports, and read back."""
    spark = df.sparkSession
    return Tables(spark, reports_dir(spark)).publish(df, name)


def _conformed(spark, data_dir, spec: EntitySpec) -> DataFrame:
    return conform_ops.conform(read_table(spark, data_dir, spec.raw_table), spec)


def _history(spark, data_dir, spec: EntitySpec) -> DataFrame:
    return layers.history(_conformed(spark, data_dir, spec), spec)


def _dedup_transactions(spark, data_dir) -> DataFrame:
    return layers.dedup_latest(_conformed(spark, data_dir, TRANSACTIONS))


def _current(spark, data_dir, spec) -> DataFrame:
    return history_ops.current(_history(spark, data_dir, spec))


def _current_values(spark, data_dir, spec) -> DataFrame:
    return history_ops.current_values(_conformed(spark, data_dir, spec), spec.key, spec.attributes)


def _sales(spark, data_dir) -> DataFrame:
    return sales.sales_fact(
        _dedup_transactions(spark, data_dir),
        _current_values(spark, data_dir, PRODUCTS),
        _current_values(spark, data_dir, STORES),
    )


def _sales_as_of(spark, data_dir) -> DataFrame:
    return sales.sales_fact_as_of(
        _dedup_transactions(spark, data_dir), _history(spark, data_dir, PRODUCTS), _history(spark, data_dir, STORES)
    )


# --- landing zone ---------------------------------------------------------------------


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity and target raw table of every landing file, by its lower-cased name."""
    landing = read_table(spark, data_dir, "landing_files")
    entity = route(F.col("file_name"), RETAIL_ENTITIES)
    return landing.select(
        "file_path", entity.alias("entity"), F.when(entity.isNotNull(), F.concat(entity, F.lit("_raw"))).alias(
            "target_table"
        )
    )


def snapshot_batch_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery batch of every landing file: the first folder below the landing root."""
    landing = read_table(spark, data_dir, "landing_files")
    return landing.select("file_path", snapshot_batch(F.col("file_path")).alias("snapshot_batch"))


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed landing files whose exact path is not yet in their own entity's raw table."""
    routed = route_files(spark, data_dir).where(F.col("entity").isNotNull()).select("file_path", "entity")
    loaded = conform_ops.union_all(
        [
            read_table(spark, data_dir, s.raw_table).select(
                F.lit(s.name).alias("entity"), F.col("source_file_path").alias("file_path")
            )
            for s in RETAIL_ENTITIES
        ]
    ).distinct()
    return routed.join(loaded, ["entity", "file_path"], "left_anti").select("file_path", "entity")


# --- silver ---------------------------------------------------------------------------


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer rows: seven business columns (two dates parsed) and lineage."""
    return _conformed(spark, data_dir, CUSTOMERS)


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product rows: six business columns (two prices parsed) and lineage."""
    return _conformed(spark, data_dir, PRODUCTS)


def conform_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows projected to four business columns and lineage, untyped."""
    return _conformed(spark, data_dir, STORES)


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows: date, quantity and discount parsed; no de-duplication."""
    return _conformed(spark, data_dir, TRANSACTIONS)


def conform_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present raw value that fails its column's type, with key, file and load time."""
    specs = (CUSTOMERS, PRODUCTS, TRANSACTIONS)
    rejected = conform_ops.union_all(
        [conform_ops.rejects(read_table(spark, data_dir, s.raw_table), s) for s in specs]
    )
    return _published(rejected, "conform_rejects")


def rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected values per delivered file and column, to decide which deliveries to send back."""
    return quality.rejects_by_file(conform_rejects(spark, data_dir))


def customer_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed customers with a record hash of their six attributes."""
    return conform_ops.with_record_hash(_conformed(spark, data_dir, CUSTOMERS), CUSTOMERS)


def product_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed products with a record hash of their five attributes."""
    return conform_ops.with_record_hash(_conformed(spark, data_dir, PRODUCTS), PRODUCTS)


def store_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed stores with a record hash of their three attributes."""
    return conform_ops.with_record_hash(_conformed(spark, data_dir, STORES), STORES)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently loaded row of each transaction ID."""
    return _dedup_transactions(spark, data_dir)


def customer_dedup_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest customer row per key and record hash."""
    return layers.dedup_key_hash(_conformed(spark, data_dir, CUSTOMERS), CUSTOMERS)


def product_dedup_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest product row per key and record hash."""
    return layers.dedup_key_hash(_conformed(spark, data_dir, PRODUCTS), PRODUCTS)


def store_dedup_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest store row per key and record hash."""
    return layers.dedup_key_hash(_conformed(spark, data_dir, STORES), STORES)


def scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 customer history by CustomerID, sequenced by load time."""
    return _history(spark, data_dir, CUSTOMERS)


def scd2_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 product history by ProductID, sequenced by load time."""
    return _history(spark, data_dir, PRODUCTS)


def scd2_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 store history by StoreID, sequenced by load time."""
    return _history(spark, data_dir, STORES)


# --- gold -----------------------------------------------------------------------------


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open customer versions: the current customer dimension."""
    return _published(_current(spark, data_dir, CUSTOMERS), "current_customers")


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open product versions: the current product dimension."""
    return _published(_current(spark, data_dir, PRODUCTS), "current_products")


def current_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open store versions: the current store dimension."""
    return _published(_current(spark, data_dir, STORES), "current_stores")


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated transactions priced and placed with current dimensions."""
    return _published(_sales(spark, data_dir), "sales_fact")


def daily_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total net sales per day and region."""
    return sales.daily_region_sales(_sales(spark, data_dir))


def region_highest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling region of each day."""
    return _published(sales.region_highest_sales(_sales(spark, data_dir)), "region_highest_sales")


def daily_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and net sales per day, region and payment method."""
    return sales.daily_payment_totals(_sales(spark, data_dir))


def payment_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preferred payment method per day and region."""
    return _published(sales.payment_preference(_sales(spark, data_dir)), "payment_preference")


def sales_fact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales priced and placed with the dimension versions valid at each load time."""
    return _sales_as_of(spark, data_dir)


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension as it stood at a fixed past instant."""
    return history_ops.as_of(_history(spark, data_dir, CUSTOMERS), F.lit(CUSTOMERS_AS_OF_INSTANT))


def sales_restatement_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regional totals under current vs. as-of-load dimensions, and the difference."""
    return sales.restatement_by_day(
        _dedup_transactions(spark, data_dir),
        _current_values(spark, data_dir, PRODUCTS),
        _current_values(spark, data_dir, STORES),
        _history(spark, data_dir, PRODUCTS),
        _history(spark, data_dir, STORES),
    )


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per day and region."""
    return sales.customer_reach(_sales(spark, data_dir))


def approx_net_sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of net line amounts per region."""
    return sales.net_sales_percentiles(_sales(spark, data_dir))


# --- monitoring -----------------------------------------------------------------------


def scd2_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, versions, open versions, changed and inconsistent keys per history."""
    return conform_ops.union_all(
        [quality.version_summary(_history(spark, data_dir, s), s.key, s.name) for s in DIMENSIONS]
    )


def history_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and changed keys per entity and UTC load day."""
    return conform_ops.union_all(
        [quality.history_changes_by_day(_history(spark, data_dir, s), s.key, s.name) for s in DIMENSIONS]
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated transactions whose product or store has no current row."""
    return quality.orphan_transactions(
        _dedup_transactions(spark, data_dir),
        _current_values(spark, data_dir, PRODUCTS),
        _current_values(spark, data_dir, STORES),
    )


def duplicate_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction IDs delivered more than once and whether the copies disagree."""
    return quality.duplicate_deliveries(_conformed(spark, data_dir, TRANSACTIONS))


def late_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded files overtaken by a file of a later delivery of the same entity."""
    return quality.late_loaded_files(read_raw(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header layouts of each entity's loaded files and the deliveries that used them."""
    return quality.schema_drift(read_table(spark, data_dir, "landing_files"), read_raw(spark, data_dir))


# --- layer jobs -----------------------------------------------------------------------
# These run the jobs against a fresh folder below the session's shared checkpoint folder
# and report what they wrote.

# Load-time cut-offs (UTC) used by silver_incremental_refresh: a first full build from
# rows loaded before the first instant, then one increment per later interval.
SILVER_INCREMENT_CUTOFFS = (
    datetime(2026, 3, 10, tzinfo=timezone.utc),
    datetime(2026, 3, 12, tzinfo=timezone.utc),
    datetime(2026, 3, 16, tzinfo=timezone.utc),
)
# Delivery batches of the history increments; batches in no group form the last one.
HISTORY_INCREMENT_BATCHES = (
    ("day_1", "day_2", "day_3", "day_4"),
    ("day_5", "day_6", "day_7", "day_8"),
)


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")


def _by_load_time(raw: dict[str, DataFrame], lo, hi) -> dict[str, DataFrame]:
    out = {}
    for name, df in raw.items():
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingestion_ts") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ingestion_ts") < F.lit(hi))
        out[name] = df.where(cond)
    return out


def _incremental_history(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    from strata.plans.histories import fold_history, read_history
    from strata.session import fresh_dir
    from strata.sources.tables import Tables

    tables = Tables(spark, fresh_dir(spark, f"{spec.name}-history"))
    rows = _conformed(spark, data_dir, spec)
    grouped = [b for group in HISTORY_INCREMENT_BATCHES for b in group]
    increments = [rows.where(F.col("snapshot_batch").isin(list(g))) for g in HISTORY_INCREMENT_BATCHES]
    increments.append(rows.where(~F.col("snapshot_batch").isin(grouped)))
    # The second increment is applied again at the end: a replay must change nothing.
    for inc in increments + [increments[1]]:
        fold_history(tables, "history", spec, inc)
    return read_history(tables, "history")


def scd2_customers_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history folded in delivery by delivery group, with a replay; equals a full build."""
    return _incremental_history(spark, data_dir, CUSTOMERS)


def scd2_products_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product history folded in delivery by delivery group, with a replay; equals a full build."""
    return _incremental_history(spark, data_dir, PRODUCTS)


def scd2_stores_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store history folded in by delivery group; the late correction file is placed by load time."""
    return _incremental_history(spark, data_dir, STORES)
