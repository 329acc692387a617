"""Streaming versions of the silver and gold jobs and of the bronze ingest.

All jobs take a streaming DataFrame (or a landing root) and return the started
``StreamingQuery``.  The default trigger, ``availableNow``, consumes everything unread
and stops, which suits a scheduled run; pass ``trigger={"processingTime": "1 minute"}``
to keep a stream running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.paths import file_name, route, snapshot_batch
from strata.operators.conform import conform
from strata.operators.ranking import latest, latest_by_id
from strata.operators.sales import preferred_payment, priced
from strata.plans.bronze import EMPTY, FAILED, ingest, read_landing
from strata.plans.histories import fold_history, having
from strata.plans.silver import TIE_BREAK, fold_transactions, read_latest, upsert_latest
from strata.sources.landing import HIDDEN, Zone, list_landing, path_of, place_of
from strata.sources.tables import Tables
from strata.spec import RETAIL_ENTITIES, TRANSACTIONS, EntitySpec

# Landing files as a streaming source: the binaryFile format lists new files for each
# micro-batch; only path, size and time are selected, so file contents are not read here.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
#: Lets adaptive execution join the small partitions of cached results.
SIZED_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def _start(stream: DataFrame, checkpoint: str, fn, trigger: dict | None) -> StreamingQuery:
    def fold(batch: DataFrame, epoch: int) -> None:
        # What a fold keeps cached after a shuffle would otherwise have a task, and a file when it is written, for
        # every shuffle partition, however small the micro-batch is. This session is the stream's own.
        batch.sparkSession.conf.set(SIZED_CACHES, "true")
        # A fold runs several actions over the micro-batch; keep it cached for their
        # duration (a lost executor's share is recomputed from the source files).
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fn(batch, epoch)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stream_latest_transactions(
    rows: DataFrame,
    tables: Tables,
    name: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert streamed raw transaction rows into a latest-row-per-ID table.

    A stored row is replaced only by a later-loaded one; replays change nothing.  Each micro-batch
    is appended; :func:`strata.plans.silver.read_latest` reads the table.
    """

    def fold(batch: DataFrame, epoch: int) -> None:
        fold_transactions(tables, name, conform(batch, TRANSACTIONS))

    return _start(rows, checkpoint, fold, trigger)


def stream_history(
    rows: DataFrame,
    tables: Tables,
    name: str,
    spec: EntitySpec,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Fold streamed raw dimension rows into a type-2 history of the stream's own.

    :func:`strata.plans.histories.read_history` reads it.
    """

    def fold(batch: DataFrame, epoch: int) -> None:
        fold_history(tables, name, spec, conform(batch, spec))

    return _start(rows, checkpoint, fold, trigger)


# Columns of a stored totals table besides the grouping columns.
ROWS, SUM, NONNULL = "__rows", "__sum", "__nonnull"


def stream_sales_totals(
    rows: DataFrame,
    tables: Tables,
    name: str,
    group_by: Sequence[str],
    current_products: DataFrame,
    current_stores: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep sales totals per ``group_by`` up to date as raw transaction rows stream in.

    A row is priced and placed when it arrives, and the latest row of each ID is kept with its
    amount and region.  Where a micro-batch changes the latest row of an ID, what the old row had
    added is subtracted and the new one's amount added, so a re-sent transaction replaces its
    earlier contribution, also after a price or region has changed, and a late sale updates its
    own day.  The totals table keeps row count, sum and count of non-null amounts per group, so a
    group whose amounts are all null reads as null.
    Totals are published before the latest-row table is updated, in a version that names the
    stream and micro-batch it was made from, so one replayed after a failure is counted once.
    """
    key = TRANSACTIONS.key
    state_name = f"{name}__latest"
    group_by = list(group_by)
    # Rows that arrive again after a price or region has changed differ in these only.
    tie_break = TIE_BREAK + ("NetSalesAmount", "Region")

    def fold(batch: DataFrame, epoch: int) -> None:
        incoming = latest(conform(batch, TRANSACTIONS), [key], "ingestion_ts", TIE_BREAK)
        incoming = priced(incoming, current_products, current_stores).persist(StorageLevel.MEMORY_AND_DISK)
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        applied = f"{query}-{epoch}"
        try:
            if not tables.has_tag(name, applied):
                _apply_deltas(incoming, batch.select(key), applied)
            upsert_latest(tables, state_name, incoming, tie_break)
        finally:
            incoming.unpersist()

    def _apply_deltas(incoming: DataFrame, ids: DataFrame, applied: str) -> None:
        if tables.exists(state_name):
            # Only stored rows of the micro-batch's IDs are compared, so its cost does not follow the whole table.
            old = latest_by_id(having(tables.read(state_name), key, ids), key, "ingestion_ts", tie_break)
            both = old.withColumn("__stored", F.lit(True)).unionByName(incoming.withColumn("__stored", F.lit(False)).select(*old.columns, "__stored"))
            order = [F.col(c).desc_nulls_last() for c in ("ingestion_ts", *tie_break, "__stored")]
            first = F.row_number().over(Window.partitionBy(key).orderBy(*order)) == 1
            # A new row that comes first counts, and the stored one that it replaces does not count any more.
            changed = both.withColumn("__first", first).where(F.col("__first") != F.col("__stored"))
            contrib = changed.withColumn("__sign", F.when(F.col("__stored"), -1).otherwise(1))
        else:
            contrib = incoming.withColumn("__sign", F.lit(1))
        delta = contrib.groupBy(*group_by).agg(
            F.sum("__sign").alias("__d_rows"),
            F.sum(F.col("__sign") * F.col("NetSalesAmount")).alias("__d_sum"),
            F.sum(F.when(F.col("NetSalesAmount").isNotNull(), F.col("__sign")).otherwise(0)).alias("__d_nonnull"),
        )
        if tables.exists(name):
            stored = tables.read(name)
            cond = None
            for g in group_by:
                c = stored[g].eqNullSafe(delta[g])
                cond = c if cond is None else cond & c
            joined = stored.join(delta, cond, "full")
            merged = joined.select(
                *[F.coalesce(stored[g], delta[g]).alias(g) for g in group_by],
                (F.coalesce(stored[ROWS], F.lit(0)) + F.coalesce(F.col("__d_rows"), F.lit(0))).alias(ROWS),
                (F.coalesce(stored[SUM], F.lit(0.0)) + F.coalesce(F.col("__d_sum"), F.lit(0.0))).alias(SUM),
                (F.coalesce(stored[NONNULL], F.lit(0)) + F.coalesce(F.col("__d_nonnull"), F.lit(0))).alias(NONNULL),
            )
        else:
            merged = delta.select(
                *group_by,
                F.col("__d_rows").alias(ROWS),
                F.coalesce(F.col("__d_sum"), F.lit(0.0)).alias(SUM),
                F.col("__d_nonnull").alias(NONNULL),
            )
        tables.publish(merged.where(F.col(ROWS) != 0), name, tag=applied)

    return _start(rows, checkpoint, fold, trigger)


def totals_as_daily_region_sales(totals: DataFrame) -> DataFrame:
    """Date, Region, TotalSales from a stored (Date, Region) totals table."""
    return totals.select("Date", "Region", F.when(F.col(NONNULL) > 0, F.col(SUM)).alias("TotalSales"))


def totals_as_payment_preference(totals: DataFrame) -> DataFrame:
    """The preferred payment method per Date and Region from stored per-method totals."""
    per_method = totals.select(
        "Date",
        "Region",
        "PaymentMethod",
        F.col(ROWS).alias("PaymentCount"),
        F.when(F.col(NONNULL) > 0, F.col(SUM)).alias("TotalSales"),
    )
    return preferred_payment(per_method)


def _arriving_files(spark: SparkSession, landing_root: str | Zone, max_files_per_trigger: int | None) -> DataFrame:
    """Landing files as a stream, with the columns that :func:`list_landing` gives them."""
    base, known_as = place_of(spark, landing_root)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = F.regexp_extract("path", r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?(/.*)$", 1)
    rel = F.substring(path, len(path_of(base)) + 1, 1 << 30)
    return reader.load(base + "/").select(
        F.concat(F.lit(known_as), rel).alias("file_path"),
        file_name(rel).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_ts"),
        F.concat(F.lit(base), rel).alias("uri"),
    )


def _listed(spark: SparkSession, landing_root: str | Zone) -> DataFrame:
    """The landing files, and whether Spark's file stream hides them, for their name or that of a folder in the zone."""
    base, _ = place_of(spark, landing_root)
    below = F.substring("uri", len(base) + 1, 1 << 30)
    return list_landing(spark, landing_root).withColumn("hidden", F.exists(F.split(below, "/"), lambda part: part.rlike(HIDDEN)))


def stream_file_history(
    spark: SparkSession,
    landing_root: str | Zone,
    tables: Tables,
    name: str,
    spec: EntitySpec,
    checkpoint: str,
    load_times: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Fold an entity's landing files into a stored type-2 history as they arrive.

    Columns are bound by each file's own header, so their order may change and columns may be
    added while the stream runs.  Rows count as loaded when their file was last modified, or at the
    ``ingestion_ts`` that ``load_times`` gives for its ``file_path``, if any.  A file that cannot be read
    stops the stream, which tries it again when restarted, so no file is passed over.  Files that
    Spark's stream hides (a name or folder with ``_`` or ``.`` first) are folded whenever this is
    called, each once; the table ``<name>__hidden_files`` lists those that are done.
    """

    def fold(batch: DataFrame, epoch: int) -> None:
        times = batch.select("file_path", F.col("modified_ts").alias("ingestion_ts"))
        if load_times is not None:
            given = load_times.select("file_path", F.col("ingestion_ts").alias("_given"))
            times = times.join(given, "file_path", "left").select("file_path", F.coalesce("_given", "ingestion_ts").alias("ingestion_ts"))
        rows = read_landing(batch.sparkSession, landing_root, spec, manifest=batch, skip_unreadable=False)
        rows = rows.join(times.select(F.col("file_path").alias("source_file_path"), "ingestion_ts"), "source_file_path")
        path = F.col("source_file_path")
        lineage = {"source_file_name": file_name(path), "snapshot_batch": snapshot_batch(path), "entity_name": F.lit(spec.name)}
        missing = {c: F.lit(None).cast("string") for c in spec.column_names if c not in rows.columns}
        fold_history(tables, name, spec, conform(rows.withColumns(lineage | missing), spec))

    done = f"{name}__hidden_files"
    hidden = _listed(spark, landing_root).where(F.col("hidden") & (route(F.col("file_name"), RETAIL_ENTITIES) == spec.name)).drop("hidden")
    if tables.exists(done):
        hidden = hidden.join(tables.read(done), "file_path", "left_anti")
    if not hidden.isEmpty():
        fold(hidden, -1)
        # Folding twice changes nothing, so a stop before this line does no harm.
        tables.append(hidden.select("file_path"), done)
    return _start(_arriving_files(spark, landing_root, max_files_per_trigger), checkpoint, fold, trigger)


def stream_landing(
    spark: SparkSession,
    landing_root: str | Zone,
    tables: Tables,
    checkpoint: str,
    specs: Sequence[EntitySpec] = RETAIL_ENTITIES,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    report_table: str = "bronze/load_report",
) -> StreamingQuery:
    """Ingest landing files as they arrive, each once, with the bronze rules.

    The stream lists new files; each micro-batch hands them to :func:`ingest`, which
    skips files that are loaded already, so a replayed micro-batch loads nothing
    twice.  Per-file outcomes are appended to the appended table ``report_table``.  A stream
    names a file only once, and never one that Spark hides (a name or folder with ``_`` or ``.``
    first), so such files, and those that failed or were empty before, are tried again whenever this is called.
    """
    _ingest_leftovers(spark, landing_root, tables, specs, report_table)

    def fold(batch: DataFrame, epoch: int) -> None:
        ingest(spark, landing_root, tables, specs, manifest=batch, report_table=report_table)

    return _start(_arriving_files(spark, landing_root, max_files_per_trigger), checkpoint, fold, trigger)


def _ingest_leftovers(spark: SparkSession, landing_root: str | Zone, tables: Tables, specs: Sequence[EntitySpec], report_table: str) -> None:
    listed = _listed(spark, landing_root)
    again = F.col("hidden")
    if tables.exists(report_table):
        missed = tables.read(report_table).where(F.col("status").isin(FAILED, EMPTY)).select("file_path", F.lit(True).alias("_missed"))
        listed = listed.join(missed.distinct(), "file_path", "left")
        again = again | F.coalesce("_missed", F.lit(False))
    leftovers = listed.where(again).drop("_missed", "hidden")
    if not leftovers.isEmpty():
        ingest(spark, landing_root, tables, specs, manifest=leftovers, report_table=report_table)


__all__ = [
    "stream_file_history",
    "stream_history",
    "stream_landing",
    "stream_latest_transactions",
    "stream_sales_totals",
    "totals_as_daily_region_sales",
    "totals_as_payment_preference",
]
