"""Entity configuration: which files belong to an entity and how its columns are typed.

Transformations take an :class:`EntitySpec` instead of hard-coded column names, so
the same operators serve any delivery whose layout is described here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Lineage columns every raw row carries, in the order the raw tables store them.
RAW_LINEAGE = ("source_file_path", "source_file_name", "snapshot_batch", "ingestion_ts", "entity_name")
# Lineage columns kept by the conformed (silver source) tables, in their output order.
CONFORMED_LINEAGE = ("snapshot_batch", "ingestion_ts", "source_file_path", "source_file_name")

# Validity columns of a type-2 history table.
START_AT = "__START_AT"
END_AT = "__END_AT"


@dataclass(frozen=True)
class EntitySpec:
    """One delivered entity.

    name     -- entity name, also the prefix of its tables (``customers`` -> ``customers_raw``)
    pattern  -- lower-case text that a file name must contain to belong to the entity
    key      -- business key column
    columns  -- (column, kind) in output order; kind is text, date, double or int
    """

    name: str
    pattern: str
    key: str
    columns: tuple[tuple[str, str], ...]

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns)

    @property
    def attributes(self) -> tuple[str, ...]:
        """Business columns other than the key: hashed and tracked by history."""
        return tuple(c for c, _ in self.columns if c != self.key)

    @property
    def typed_columns(self) -> tuple[tuple[str, str], ...]:
        return tuple((c, k) for c, k in self.columns if k != "text")


CUSTOMERS = EntitySpec(
    "customers",
    "customer",
    "CustomerID",
    (
        ("CustomerID", "text"),
        ("FirstName", "text"),
        ("LastName", "text"),
        ("Gender", "text"),
        ("BirthDate", "date"),
        ("City", "text"),
        ("JoinDate", "date"),
    ),
)

PRODUCTS = EntitySpec(
    "products",
    "product",
    "ProductID",
    (
        ("ProductID", "text"),
        ("ProductName", "text"),
        ("Category", "text"),
        ("SubCategory", "text"),
        ("UnitPrice", "double"),
        ("CostPrice", "double"),
    ),
)

STORES = EntitySpec(
    "stores",
    "store",
    "StoreID",
    (
        ("StoreID", "text"),
        ("StoreName", "text"),
        ("City", "text"),
        ("Region", "text"),
    ),
)

TRANSACTIONS = EntitySpec(
    "transactions",
    "transaction",
    "TransactionID",
    (
        ("TransactionID", "text"),
        ("Date", "date"),
        ("CustomerID", "text"),
        ("ProductID", "text"),
        ("StoreID", "text"),
        ("Quantity", "int"),
        ("Discount", "double"),
        ("PaymentMethod", "text"),
    ),
)

# Routing order matters: a file goes to the first entity whose pattern its name contains.
RETAIL_ENTITIES = (CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS)
DIMENSIONS = (CUSTOMERS, PRODUCTS, STORES)
