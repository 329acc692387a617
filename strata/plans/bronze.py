"""Bronze job: load each new landing file once into its entity's raw table.

A run is a handful of Spark jobs, however many files arrived:

1. list the landing root, route files to entities by name and label each with its delivery
   batch;
2. set files aside that have a load record, one small row per loaded file, so that the cost of
   a run does not grow with the rows loaded before it, and fetch the header line of the others;
3. per entity, read each header layout's files in one CSV read, match columns by name,
   attach lineage (path, file name, batch, load time, entity) and append once.

Every file gets its own ``ingestion_ts``, shared by its rows: the run's start plus the
file's rank in natural batch order (``day_2`` before ``day_10``) and then path, in
microseconds, so files of later deliveries always count as newer.  A run starts after
the latest load already stored.

Failure isolation: a file whose header cannot be read is reported ``failed``; if an
entity's append fails, its files are split in halves and retried until the failing
file is isolated, so one bad file never blocks the others.  An append is one Spark
write job, committed as a whole, so a run stopped midway leaves every file either
fully loaded or absent, and the next run loads what is missing.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.paths import DAY_BATCH, route, snapshot_batch
from strata.operators.conform import union_all
from strata.operators.erasure import unnamed_customers, without_customers
from strata.plans.concurrent import run_all
from strata.session import shared_dir
from strata.sources.landing import Zone, list_landing, path_of, probe_headers, read_csv_group, readable_uri
from strata.sources.tables import Tables
from strata.spec import CUSTOMERS, RAW_LINEAGE, RETAIL_ENTITIES, TRANSACTIONS, EntitySpec

REPORT_SCHEMA = (
    "file_path string, entity string, snapshot_batch string, status string, row_count long, "
    "ingestion_ts timestamp, error string"
)
#: One row per file in a raw table, with the folder of the append that brought it.
LOAD_RECORDS = "bronze/loaded_files"
#: Customers whose personal data must not be loaded any more.
ERASED_CUSTOMERS = "bronze/erased_customers"
#: Appends to the load records after which they are rewritten as one.
RECORD_FOLDERS = 64
LOADED, ALREADY_LOADED, UNMATCHED, EMPTY, FAILED = "loaded", "already_loaded", "unmatched", "empty", "failed"


def raw_name(spec: EntitySpec) -> str:
    return f"bronze/{spec.raw_table}"


def natural_batch_key(batch: str) -> tuple:
    """Python twin of :func:`strata.functions.paths.batch_order` for the per-run file list."""
    import re

    m = re.match(DAY_BATCH, batch or "")
    return (0, int(m.group(1)), batch) if m else (1, 0, batch or "")


@dataclass
class _File:
    file_path: str
    file_name: str
    uri: str
    entity: str | None
    batch: str
    header: str | None = None
    has_data: bool = False
    error: str | None = None
    status: str | None = None
    rows: int = 0
    ts: dt.datetime | None = None


def load_records(tables: Tables, specs: Sequence[EntitySpec]) -> DataFrame | None:
    """``entity``, ``folder``, ``file_path``, ``ingestion_ts`` and ``row_count`` of every loaded file.

    The raw tables decide what is loaded; records only save reading them again.  Appends
    without records, such as those of a run that stopped, are counted and recorded first.
    """
    known = set()
    if tables.exists(LOAD_RECORDS):
        known = {tuple(r) for r in tables.read(LOAD_RECORDS).select("entity", "folder").distinct().collect()}
    counted, current = [], set()
    for spec in specs:
        folders = tables.folders(raw_name(spec))
        current |= {(spec.name, folder) for folder in folders}
        if new := [folder for folder in folders if (spec.name, folder) not in known]:
            rows = with_folder(tables.read(raw_name(spec), new)).select("folder", F.col("source_file_path").alias("file_path"), "ingestion_ts")
            noted = tables.loads(raw_name(spec), new).select("folder", F.col("source_file_path").alias("file_path"), "ingestion_ts")
            # A file that was loaded stays so, even if none of its rows is left.
            files = rows.withColumn("row", F.lit(1)).unionByName(noted.withColumn("row", F.lit(0)))
            files = files.groupBy("file_path", "ingestion_ts").agg(F.max_by("folder", "row").alias("folder"), F.sum("row").alias("row_count"))
            counted.append(files.select(F.lit(spec.name).alias("entity"), "folder", "file_path", "ingestion_ts", "row_count"))
    if counted:
        tables.append(union_all(counted).coalesce(1), LOAD_RECORDS)
        if len(tables.folders(LOAD_RECORDS)) > RECORD_FOLDERS:
            tables.publish(tables.read(LOAD_RECORDS).coalesce(1), LOAD_RECORDS)
    if not tables.exists(LOAD_RECORDS):
        return None
    named = {spec.name for spec in specs}
    replaced = [folder for entity, folder in known - current if entity in named]
    return tables.read(LOAD_RECORDS).where(~F.col("folder").isin(replaced))


def with_folder(rows: DataFrame) -> DataFrame:
    """``rows`` of a table with the name of the ``folder`` that holds each."""
    return rows.withColumn("folder", F.element_at(F.split("_metadata.file_path", "/"), -2))


def _start_time(run_ts: dt.datetime | None, last: dt.datetime | None) -> dt.datetime:
    start = run_ts or dt.datetime.now(dt.timezone.utc)
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    if last is not None:
        # Spark hands out timestamps without a zone, in the local one.
        start = max(start, last.astimezone(dt.timezone.utc) + dt.timedelta(microseconds=1))
    return start


def plan_files(
    spark: SparkSession,
    landing_root: str | Zone,
    tables: Tables,
    specs: Sequence[EntitySpec] = RETAIL_ENTITIES,
    manifest: DataFrame | None = None,
    records: DataFrame | None = None,
) -> tuple[list[_File], DataFrame]:
    """Routed files this run must load (with headers) and the report rows of all others.

    Only the new files reach the driver, since their paths are needed to issue the
    reads.  ``manifest`` (columns as :func:`list_landing` returns) replaces the listing,
    for callers that already know which files arrived; ``records`` are those of
    :func:`load_records`, where there are any.
    """
    if manifest is None:
        manifest = list_landing(spark, landing_root)
    routed = manifest.withColumn("entity", route(F.col("file_name"), specs)).withColumn(
        "snapshot_batch", snapshot_batch(F.col("file_path"))
    )
    if records is not None:
        marks = records.select("entity", "file_path", F.lit(True).alias("_loaded")).distinct()
        routed = routed.join(marks, ["entity", "file_path"], "left")
    else:
        routed = routed.withColumn("_loaded", F.lit(None).cast("boolean"))
    # One listing per run: both the files to load and the rest of the report come from
    # this snapshot, taken before any append of the run.
    shared_dir(spark)
    routed = routed.checkpoint(eager=True)
    files = _with_headers(spark, routed.where(F.col("entity").isNotNull() & F.col("_loaded").isNull()))
    for f in files:
        if f.error is not None:
            f.status = FAILED
        elif not f.has_data:
            f.status = EMPTY
    return files, _settled(routed)


def _with_headers(spark: SparkSession, routed: DataFrame) -> list[_File]:
    rows = routed.select("file_path", "file_name", "uri", "entity", "snapshot_batch").collect()
    return [_File(*row, *header) for row, header in zip(rows, probe_headers(spark, [r.uri for r in rows]))]


def _settled(routed: DataFrame) -> DataFrame:
    """Report rows of files this run will not load (unmatched or already loaded).

    They stay distributed: a landing zone keeps every old delivery, so this part of the
    report grows with history and is never collected.  It is derived from the run's
    checkpointed listing, so it shows the state before this run's appends.
    """
    status = F.when(F.col("entity").isNull(), F.lit(UNMATCHED)).otherwise(F.lit(ALREADY_LOADED))
    rows = routed.where(F.col("entity").isNull() | F.col("_loaded").isNotNull()).select(
        "file_path",
        "entity",
        "snapshot_batch",
        status.alias("status"),
        F.lit(0).cast("long").alias("row_count"),
        F.lit(None).cast("timestamp").alias("ingestion_ts"),
        F.lit(None).cast("string").alias("error"),
    )
    return rows


def _entity_frame(spark: SparkSession, files: list[_File], options) -> DataFrame:
    """An entity's new files as raw rows: business columns, then the five lineage columns.

    There is one CSV read per header layout, and columns are matched by name.  Layouts are taken in
    the natural order of their first delivery, so the earliest layout's column order leads.
    """
    by_header: dict[str, list[str]] = defaultdict(list)
    sources = []
    for f in sorted(files, key=lambda f: (natural_batch_key(f.batch), f.file_path)):
        uri = readable_uri(spark, f.uri)
        by_header[f.header].append(uri)
        sources.append((path_of(uri), f.file_path, f.file_name, f.batch, f.ts, f.entity))
    frames = [read_csv_group(spark, uris, header, options) for header, uris in by_header.items()]
    data = frames[0]
    for f in frames[1:]:
        data = data.unionByName(f, allowMissingColumns=True)
    lineage = spark.createDataFrame(
        sources,
        "_source string, source_file_path string, source_file_name string, snapshot_batch string, ingestion_ts timestamp, entity_name string",
    )
    business = [c for c in data.columns if c != "_path"]
    # Spark does not know how small this list is, and would shuffle all new rows by file to join it.
    joined = data.join(F.broadcast(lineage), data["_path"] == lineage["_source"], "inner")
    return joined.select(*[data[f"`{c}`"] for c in business], *[lineage[c] for c in RAW_LINEAGE])


def _permitted(tables: Tables, rows: DataFrame) -> DataFrame:
    """New raw rows without the customers who had their data erased."""
    if CUSTOMERS.key not in rows.columns or not tables.exists(ERASED_CUSTOMERS):
        return rows
    change = unnamed_customers if TRANSACTIONS.key in rows.columns else without_customers
    return change(rows, tables.read(ERASED_CUSTOMERS))


def read_landing(
    spark: SparkSession, landing_root: str | Zone, spec: EntitySpec, specs: Sequence[EntitySpec] = RETAIL_ENTITIES,
    csv_options: dict | None = None, manifest: DataFrame | None = None, skip_unreadable: bool = True,
) -> DataFrame:
    """All landing files routed to ``spec`` in one DataFrame, columns bound by each file's header.

    Columns: the union of the header names of files with data lines (all strings, null
    where a file lacks the column) and ``source_file_path``.  Header-only files give no rows.
    ``manifest`` replaces the listing, as in :func:`plan_files`.  A file that cannot be read is left
    out, or raises an error unless ``skip_unreadable``.
    """
    listed = list_landing(spark, landing_root) if manifest is None else manifest
    routed = listed.withColumns({"entity": route(F.col("file_name"), specs), "snapshot_batch": snapshot_batch(F.col("file_path"))})
    files = _with_headers(spark, routed.where(F.col("entity") == spec.name))
    if not skip_unreadable and (failed := [f"{f.file_path}: {f.error}" for f in files if f.error is not None]):
        raise OSError("cannot read " + "; ".join(failed))
    readable = [f for f in files if f.error is None and f.has_data]
    if not readable:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in (*spec.column_names, "source_file_path")))
    return _entity_frame(spark, readable, csv_options).drop(*(c for c in RAW_LINEAGE if c != "source_file_path"))


def ingest(
    spark: SparkSession,
    landing_root: str | Zone,
    tables: Tables,
    specs: Sequence[EntitySpec] = RETAIL_ENTITIES,
    run_ts: dt.datetime | None = None,
    on_commit: Callable[[str, list[str]], None] | None = None,
    files_per_append: int | None = None,
    csv_options: dict | None = None,
    manifest: DataFrame | None = None,
    report_table: str | None = None,
    concurrent: bool = True,
) -> DataFrame:
    """Load new landing files into the raw tables; returns one report row per landing file.

    The report's rows for new files are built on the driver (one per file this run
    read); rows for unmatched and already loaded files stay distributed.

    Report columns: file_path, entity, snapshot_batch, status (loaded, already_loaded,
    unmatched, empty or failed), row_count (rows loaded by this run), ingestion_ts and
    error.  ``files_per_append`` limits how many files one append may carry (``1`` loads
    file by file); ``on_commit(entity, paths)`` is called after each committed append.
    With ``report_table`` the report is also appended, stamped with the run's start, to
    that appended table, which then holds the outcome of every file in every run.
    Entities are appended concurrently (each to its own table) unless ``concurrent`` is
    false, which appends them one after another in routing order.
    """
    records = load_records(tables, specs)
    files, settled = plan_files(spark, landing_root, tables, specs, manifest, records)
    todo = sorted((f for f in files if f.status is None), key=lambda f: (natural_batch_key(f.batch), f.file_path))
    start = _start_time(run_ts, records.agg(F.max("ingestion_ts")).first()[0] if todo and records is not None else None)
    for rank, f in enumerate(todo):
        f.ts = start + dt.timedelta(microseconds=rank)
    by_entity: dict[str, list[_File]] = defaultdict(list)
    for f in todo:
        by_entity[f.entity].append(f)
    def load(spec: EntitySpec):
        def run():
            pending = by_entity.get(spec.name, [])
            step = files_per_append or max(len(pending), 1)
            for i in range(0, len(pending), step):
                _append_isolating_failures(spark, tables, spec, pending[i : i + step], csv_options, on_commit)

        return run

    steps = {spec.name: load(spec) for spec in specs if by_entity.get(spec.name)}
    if concurrent:
        run_all(steps)
    else:
        for step in steps.values():
            step()
    _count_loaded_rows(tables, specs, [f for f in todo if f.status == LOADED])
    rows = [(f.file_path, f.entity, f.batch, f.status, f.rows, f.ts, f.error) for f in files]
    report = settled.unionByName(spark.createDataFrame(rows, REPORT_SCHEMA))
    if report_table is not None:
        tables.append(report.withColumn("run_started", F.lit(start)), report_table)
    return report


def reload_files(
    spark: SparkSession, landing_root: str | Zone, tables: Tables, paths: Sequence[str],
    specs: Sequence[EntitySpec] = RETAIL_ENTITIES, csv_options: dict | None = None,
) -> dict[str, DataFrame]:
    """Replace the raw rows of loaded files by what the files at the same addresses hold now.

    New rows take the load time of those they replace, so later deliveries still win.  Only the folders that
    hold these files are written anew, and an entity's files change all at once or not at all; a stopped run is
    simply run again.  Files that were never loaded are left to :func:`ingest`, and one that is missing or
    cannot be read raises an error before anything is changed.  Returns the loads concerned per entity, for
    :func:`strata.plans.silver.restate_loads`.
    """
    records = load_records(tables, specs)
    held = [] if records is None else records.where(F.col("file_path").isin(list(paths))).collect()
    times = {r.file_path: r.ingestion_ts for r in held}
    listed = list_landing(spark, landing_root).where(F.col("file_path").isin(list(times)))
    routed = listed.withColumns({"entity": route(F.col("file_name"), specs), "snapshot_batch": snapshot_batch(F.col("file_path"))})
    files = _with_headers(spark, routed)
    missing = times.keys() - {f.file_path for f in files}
    if problems := [f"{f.file_path}: {f.error}" for f in files if f.error] + [f"{path}: missing" for path in sorted(missing)]:
        raise OSError("cannot reload " + "; ".join(problems))
    for f in files:
        f.ts = times[f.file_path]
    schema = "source_file_path string, ingestion_ts timestamp"
    done = {}
    for spec in specs:
        own = [f for f in files if f.entity == spec.name]
        if own:
            folders = sorted({r.folder for r in held if r.entity == spec.name})
            rows = tables.read(raw_name(spec), folders).where(~F.col("source_file_path").isin([f.file_path for f in own]))
            if filled := [f for f in own if f.has_data]:
                rows = rows.unionByName(_permitted(tables, _entity_frame(spark, filled, csv_options)), allowMissingColumns=True)
            loads = records.where((F.col("entity") == spec.name) & F.col("folder").isin(folders))
            tables.replace(rows, raw_name(spec), folders, loads.withColumnRenamed("file_path", "source_file_path"))
            done[spec.name] = spark.createDataFrame([(f.file_path, f.ts) for f in own], schema)
    return done


def _append_isolating_failures(spark, tables, spec, files, options, on_commit) -> None:
    if not files:
        return
    try:
        tables.append(_permitted(tables, _entity_frame(spark, files, options)), raw_name(spec))
    except Exception as exc:
        if len(files) == 1:
            files[0].status = FAILED
            files[0].error = f"{type(exc).__name__}: {exc}"
            return
        mid = len(files) // 2
        _append_isolating_failures(spark, tables, spec, files[:mid], options, on_commit)
        _append_isolating_failures(spark, tables, spec, files[mid:], options, on_commit)
        return
    for f in files:
        f.status = LOADED
    if on_commit is not None:
        on_commit(spec.name, [f.file_path for f in files])


def _count_loaded_rows(tables: Tables, specs, loaded: list[_File]) -> None:
    """Rows per file written by this run, from the load records of its appends."""
    if not loaded:
        return
    first = min(f.ts for f in loaded)
    records = load_records(tables, specs)
    counts = {} if records is None else {
        (r.entity, r.file_path): r.row_count for r in records.where(F.col("ingestion_ts") >= F.lit(first)).collect()
    }
    for f in loaded:
        f.rows = counts.get((f.entity, f.file_path), 0)
        if f.rows == 0:
            f.status = EMPTY


def loaded_files(report: DataFrame) -> DataFrame:
    """Files a run loaded: entity, file_path, snapshot_batch, rows_loaded."""
    return report.where(F.col("status") == LOADED).select(
        "entity", "file_path", "snapshot_batch", F.col("row_count").alias("rows_loaded")
    )


def raw_table_sizes(tables: Tables, specs: Sequence[EntitySpec] = RETAIL_ENTITIES) -> DataFrame:
    """Rows and distinct source files per raw table."""
    spark = tables.spark
    frames = []
    for s in specs:
        if tables.exists(raw_name(s)):
            frames.append(
                tables.read(raw_name(s)).agg(
                    F.lit(s.name).alias("entity"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.countDistinct("source_file_path").alias("file_count"),
                )
            )
        else:
            frames.append(spark.createDataFrame([(s.name, 0, 0)], "entity string, row_count long, file_count long"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
