"""Column expressions shared by the operators; all are built-in Spark functions."""

from strata.functions.hashing import record_hash
from strata.functions.parse import parse_date, parse_double, parse_int, parse_typed
from strata.functions.paths import batch_order, file_name, route, snapshot_batch, utc_date

__all__ = [
    "batch_order",
    "file_name",
    "parse_date",
    "parse_double",
    "parse_int",
    "parse_typed",
    "record_hash",
    "route",
    "snapshot_batch",
    "utc_date",
]
