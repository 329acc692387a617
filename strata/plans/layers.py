"""Pure DataFrame builders for the silver and gold layers of the retail model.

These functions only describe plans; the jobs in :mod:`strata.plans.silver` and
:mod:`strata.plans.gold` decide what is written and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.conform import with_record_hash
from strata.operators.history import scd2
from strata.operators.ranking import latest, latest_by_id
from strata.spec import TRANSACTIONS, EntitySpec

SILVER_TABLES = (
    "customers_source",
    "products_source",
    "stores_source",
    "transactions",
    "customers_scd2",
    "products_scd2",
    "stores_scd2",
)
GOLD_TABLES = (
    "customers_current",
    "products_current",
    "stores_current",
    "sales",
    "region_highest_sales",
    "payment_preference",
)


def dedup_latest(conformed: DataFrame, spec: EntitySpec = TRANSACTIONS) -> DataFrame:
    """Most recently loaded row per key; equal load times are broken by the row's values."""
    tie_break = spec.attributes + ("source_file_path",)
    return latest_by_id(conformed, spec.key, "ingestion_ts", tie_break)


def dedup_key_hash(conformed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Latest row per key and record hash: drops re-deliveries of identical attributes."""
    hashed = with_record_hash(conformed, spec)
    return latest(hashed, [spec.key, "record_hash"], "ingestion_ts", spec.attributes + ("source_file_path",))


def history(conformed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Type-2 history of a conformed dimension, sequenced by load time."""
    return scd2(conformed, spec.key, spec.attributes, "ingestion_ts")


__all__ = [
    "GOLD_TABLES",
    "SILVER_TABLES",
    "dedup_key_hash",
    "dedup_latest",
    "history",
]
