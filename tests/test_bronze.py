"""Bronze ingest on real files in a fresh folder.  File names and contents are made up
for the tests; one file is deliberately corrupted to check failure isolation."""

import gzip
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.plans.bronze import LOAD_RECORDS, ingest, load_records, raw_name, read_landing, reload_files
from strata.session import fresh_dir
from strata.sources import landing as landing_zone
from strata.sources.landing import Zone, list_landing, path_of
from strata.sources.tables import Tables
from strata.spec import CUSTOMERS, STORES


def _write(root: Path, rel: str, text: str | bytes, gz: bool = False):
    p = root / rel.lstrip("/")
    p.parent.mkdir(parents=True, exist_ok=True)
    if gz:
        with gzip.open(p, "wt", encoding="utf-8") as fh:
            fh.write(text)
    elif isinstance(text, bytes):
        p.write_bytes(text)
    else:
        p.write_text(text, encoding="utf-8")


@pytest.fixture()
def landing():
    root = Path(tempfile.mkdtemp(prefix="strata-landing-"))
    _write(root, "/lake/landing/day_1/stores_a.csv", "StoreID,StoreName,City,Region\nS1,One,Oslo,West\nS2,Two,Bergen,\n")
    _write(root, "/lake/landing/day_2/manual upload/Stores[1].csv", "Region,StoreID,StoreName,City,Manager\nEast,S3,Three,Rome,Ann\n")
    _write(root, "/lake/landing/day_2/stores1.csv", "﻿\n\nStoreID,StoreName,City,Region\nS4,Four,Nice,North\n")
    _write(root, "/lake/landing/day_10/stores_%25.csv.gz", "StoreID,StoreName,City,Region\nS5,Five,Graz,South\n", gz=True)
    _write(root, "/lake/landing/day_2/stores_header_only.csv", "StoreID,StoreName,City,Region\n")
    _write(root, "/lake/landing/day_2/_SUCCESS", "")
    _write(root, "/lake/landing/day_2/.manifest.json", "{}\n")
    _write(root, "/lake/landing/day_2/employee_master.csv", "EmployeeID\nE1\n")
    _write(root, "/lake/landing/day_3/stores_broken.csv.gz", b"not gzip at all")
    _write(root, "/lake/landing/day_3/_stores_late.csv", "StoreID,StoreName,City,Region\nS6,Six,Cork,South\n")
    _write(root, "/lake/landing/store_fix.csv", "StoreID,StoreName,City,Region\nS1,One,Oslo,West \n")
    return str(root)


def test_listing_includes_hidden_and_empty_files(spark, landing):
    names = {r.file_name for r in list_landing(spark, landing).collect()}
    assert {"_SUCCESS", ".manifest.json", "Stores[1].csv", "stores_%25.csv.gz"} <= names


def test_new_rows_stay_where_they_are_read(spark, landing, capsys):
    read_landing(spark, Zone(landing, ""), STORES).explain()
    plan = capsys.readouterr().out
    assert "BuildRight" in plan and "BuildLeft" not in plan and "hashpartitioning" not in plan


def test_ingest_binds_by_header_and_reports_every_file(spark, landing):
    tables = Tables(spark, fresh_dir(spark, "test-bronze"))
    report = {r.file_path: r for r in ingest(spark, Zone(landing, ""), tables).collect()}
    status = {p.rsplit("/", 1)[-1]: r.status for p, r in report.items()}
    assert status["stores_a.csv"] == "loaded" and status["Stores[1].csv"] == "loaded"
    assert status["stores_header_only.csv"] == "empty" and status["_SUCCESS"] == "unmatched"
    assert status["employee_master.csv"] == "unmatched" and status["stores_broken.csv.gz"] == "failed"
    assert status["_stores_late.csv"] == "loaded" and report["/lake/landing/day_3/_stores_late.csv"].row_count == 1
    assert status["stores_%25.csv.gz"] == "loaded" and status["stores1.csv"] == "loaded"
    raw = tables.read(raw_name(STORES))
    got = {r.StoreID: (r.Region, r.Manager, r.snapshot_batch, r.source_file_name) for r in raw.collect()}
    assert got["S3"] == ("East", "Three" and "Ann", "day_2", "Stores[1].csv")
    assert got["S2"][0] is None and got["S1"][1] is None
    assert got["S5"][2] == "day_10" and got["S6"][2:] == ("day_3", "_stores_late.csv")
    loads = {r.source_file_path: r.ingestion_ts for r in raw.select("source_file_path", "ingestion_ts").distinct().collect()}
    day2 = [t for p, t in loads.items() if "/day_2/" in p]
    day10 = [t for p, t in loads.items() if "/day_10/" in p]
    assert max(day2) < min(day10)
    assert raw.groupBy("source_file_path").agg(F.countDistinct("ingestion_ts").alias("n")).where("n > 1").count() == 0


def test_rerun_loads_nothing_and_rewritten_file_is_not_reloaded(spark, landing):
    tables = Tables(spark, fresh_dir(spark, "test-bronze"))
    ingest(spark, landing, tables)
    before = tables.read(raw_name(STORES)).count()
    _write(Path(landing), "/lake/landing/day_1/stores_a.csv", "StoreID,StoreName,City,Region\nS9,Nine,Lima,West\n")
    second = ingest(spark, landing, tables).collect()
    assert tables.read(raw_name(STORES)).count() == before
    assert {r.status for r in second} <= {"already_loaded", "unmatched", "empty", "failed"}


def test_read_landing_matches_columns_by_name(spark, landing):
    df = read_landing(spark, landing, STORES)
    got = {r.StoreID: r.Region for r in df.collect()}
    assert got["S3"] == "East" and got["S1"] in ("West", "West ")


def test_customer_routing_wins_over_transactions(spark):
    root = Path(tempfile.mkdtemp(prefix="strata-landing-"))
    _write(root, "/lake/landing/day_1/customer_transactions_summary.csv", "CustomerID,TxCount\nC1,3\n")
    tables = Tables(spark, fresh_dir(spark, "test-bronze"))
    report = ingest(spark, str(root), tables).collect()
    assert [(r.entity, r.status) for r in report] == [("customers", "loaded")]
    assert tables.read(raw_name(CUSTOMERS)).columns[:2] == ["CustomerID", "TxCount"]
    assert os.path.exists(root)


def test_duplicate_and_blank_header_names_load_with_spark_names(spark):
    root = Path(tempfile.mkdtemp(prefix="strata-landing-"))
    _write(root, "/lake/landing/day_1/stores_dup.csv", 'StoreID,City,City,\nS1,"Oslo, East",Old,x\n')
    tables = Tables(spark, fresh_dir(spark, "test-bronze"))
    report = ingest(spark, str(root), tables).collect()
    assert [r.status for r in report] == ["loaded"]
    row = tables.read(raw_name(STORES)).first()
    assert (row.StoreID, row.City1, row.City2, row._c3) == ("S1", "Oslo, East", "Old", "x")


def test_paths_leave_out_buckets_and_containers():
    assert path_of("s3a://bucket/lake/a b.csv") == "/lake/a b.csv"
    assert path_of("abfss://box@account.dfs.core.windows.net/lake/x.csv") == "/lake/x.csv"
    assert path_of("file:/lake/x.csv") == path_of("file:///lake/x.csv") == path_of("/lake/x.csv") == "/lake/x.csv"


def test_an_append_without_records_is_recorded_by_the_next_run(spark, landing):
    tables = Tables(spark, fresh_dir(spark, "test-bronze"))

    def stop(entity, paths):
        raise InterruptedError(entity)

    with pytest.raises(InterruptedError):
        ingest(spark, landing, tables, on_commit=stop)
    assert not tables.exists(LOAD_RECORDS)
    assert "loaded" not in {r.status for r in ingest(spark, landing, tables).collect()}
    records = load_records(tables, [STORES]).collect()
    assert sum(r.row_count for r in records) == tables.read(raw_name(STORES)).count() == 7


@pytest.fixture()
def container(spark):
    """Gives a local folder an address like that of an object store's container, without a network."""

    def mount(name: str, folder: str) -> str:
        spark._jsc.hadoopConfiguration().set(f"fs.viewfs.mounttable.{name}.link./lake", f"file:{folder}/lake")
        return f"viewfs://{name}"

    return mount


def test_equal_paths_in_two_containers_are_two_files(spark, landing, container):
    other = Path(tempfile.mkdtemp(prefix="strata-landing-"))
    _write(other, "/lake/landing/day_1/stores_a.csv", "StoreID,StoreName,City,Region\nS9,Nine,Lima,West\n")
    tables = Tables(spark, fresh_dir(spark, "test-bronze"))
    first, second = container("first", landing), container("second", str(other))
    assert ingest(spark, first, tables).where("status = 'loaded'").count() == 6
    assert [r.file_path for r in ingest(spark, second, tables).collect()] == ["viewfs://second/lake/landing/day_1/stores_a.csv"]
    assert ingest(spark, first, tables).where("status = 'loaded'").isEmpty()
    rows = tables.read(raw_name(STORES)).where("source_file_name = 'stores_a.csv'")
    got = sorted((r.StoreID, r.source_file_path, r.snapshot_batch) for r in rows.collect())
    assert got == [(s, f"viewfs://{c}/lake/landing/day_1/stores_a.csv", "day_1") for s, c in (("S1", "first"), ("S2", "first"), ("S9", "second"))]


def test_reloaded_files_keep_their_load_time(spark, landing):
    zone, tables = Zone(landing, ""), Tables(spark, fresh_dir(spark, "test-reload"))
    ingest(spark, zone, tables, files_per_append=3)
    path = "/lake/landing/day_1/stores_a.csv"
    rows = lambda: sorted((r.source_file_path, r.ingestion_ts, r.StoreID, r.Region or "") for r in tables.read(raw_name(STORES)).collect())
    before, folders = rows(), tables.folders(raw_name(STORES))
    time = next(r[1] for r in before if r[0] == path)
    _write(Path(landing), path, "StoreID,Region\nS1,North\n")
    for _ in range(2):
        assert [tuple(r) for r in reload_files(spark, zone, tables, [path, "/never/loaded.csv"])["stores"].collect()] == [(path, time)]
        assert rows() == sorted([r for r in before if r[0] != path] + [(path, time, "S1", "North")])
    assert len(set(folders) & set(tables.folders(raw_name(STORES)))) == len(folders) - 1
    _write(Path(landing), path, "StoreID,Region\n")
    reload_files(spark, zone, tables, [path])
    assert {r.status for r in ingest(spark, zone, tables).collect() if r.file_path == path} == {"already_loaded"}
    os.unlink(landing + path)
    with pytest.raises(OSError, match="missing"):
        reload_files(spark, zone, tables, [path])


def test_listing_in_pages_is_the_same_either_way(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing_zone, "PAGE_FILES", 3)
    names = ["top.csv", "day_1/a, \"b\".csv", "day_1/_late x/.é.csv", "day_2/p/q/%41+[1].csv"] + [f"day_3/{i}.csv" for i in range(8)]
    for name in names:
        (tmp_path / "zone" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "zone" / name).write_text(name)
    (tmp_path / "zone/day_4").mkdir()
    (tmp_path / "zone/linked").symlink_to(tmp_path / "zone/day_1")
    names += ["linked/a, \"b\".csv", "linked/_late x/.é.csv"]
    for flat in (False, True):
        found = list_landing(spark, Zone(str(tmp_path / "zone"), "store://old"), flat).collect()
        assert sorted(r.file_path for r in found) == sorted(f"store://old/{name}" for name in names)
        assert all(r.file_name == r.uri.rsplit("/", 1)[1] and r.size_bytes > 0 and r.modified_ts for r in found)
    (tmp_path / "none").mkdir()
    assert list_landing(spark, str(tmp_path / "none")).count() == 0
