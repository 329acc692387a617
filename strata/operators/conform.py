"""Silver typing: project raw rows to an entity's typed columns, and list values that fail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.hashing import plain_number, record_hash
from strata.functions.parse import parse_typed
from strata.spec import CONFORMED_LINEAGE, EntitySpec


def conform(raw: DataFrame, spec: EntitySpec, on_error: str = "null") -> DataFrame:
    """Typed business columns followed by the four conformed lineage columns.

    Text is kept exactly as delivered (no trimming, case folding or normalization);
    typed values that do not parse become null (or fail the job with
    ``on_error="raise"``).  Other raw columns (``entity_name``, columns added by later
    deliveries) are dropped.  A narrow projection, so the Parquet scan reads only these
    columns.
    """
    cols = [parse_typed(F.col(c), kind, on_error).alias(c) for c, kind in spec.columns]
    cols += [F.col(c) for c in CONFORMED_LINEAGE]
    return raw.select(*cols)


def with_record_hash(conformed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Adds ``record_hash`` over the entity's non-key business attributes."""
    kinds = dict(spec.columns)
    values = [plain_number(F.col(c)) if kinds[c] == "double" else F.col(c) for c in spec.attributes]
    return conformed.withColumn("record_hash", record_hash(*values))


def rejects(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per raw value that is present but does not parse as its column's type.

    Columns: entity, key_value, column_name, raw_value, source_file_path, ingestion_ts.
    The check is a filter and a small explode of at most one entry per typed column,
    evaluated in one pass over the raw rows.
    """
    typed = spec.typed_columns
    if not typed:
        return raw.sparkSession.createDataFrame([], REJECT_SCHEMA)
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                (F.col(c).isNotNull() & parse_typed(F.col(c), kind).isNull()).alias("bad"),
            )
            for c, kind in typed
        ]
    )
    failed = F.filter(checks, lambda s: s["bad"])
    return (
        raw.select(
            F.lit(spec.name).alias("entity"),
            F.col(spec.key).alias("key_value"),
            F.explode(failed).alias("r"),
            "source_file_path",
            "ingestion_ts",
        )
        .select("entity", "key_value", "r.column_name", "r.raw_value", "source_file_path", "ingestion_ts")
    )


REJECT_SCHEMA = (
    "entity string, key_value string, column_name string, raw_value string, "
    "source_file_path string, ingestion_ts timestamp"
)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
