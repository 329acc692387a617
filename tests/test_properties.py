"""Properties: the ingest's job count does not grow with the number of files, and
folding history in arbitrary increments equals a full build.  Rows are made up."""

import datetime as dt
import random
import tempfile
from pathlib import Path

from strata.operators.history import scd2
from strata.plans.bronze import ingest
from strata.plans.histories import fold_history, read_history
from strata.session import fresh_dir
from strata.sources.tables import Tables
from strata.spec import STORES


def _landing_with(n_files: int) -> str:
    root = Path(tempfile.mkdtemp(prefix="strata-many-"))
    for i in range(n_files):
        p = root / "lake" / "landing" / f"day_{i % 5 + 1}" / f"stores_{i:04d}.csv"
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(f"StoreID,StoreName,City,Region\nS{i},Name {i},City,West\n", encoding="utf-8")
    return str(root)


def _jobs_for(spark, n_files: int) -> int:
    root = _landing_with(n_files)
    tables = Tables(spark, fresh_dir(spark, "test-many"))
    tracker = spark.sparkContext.statusTracker()
    group = f"ingest-{n_files}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        report = ingest(spark, root, tables)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sum(1 for r in report.collect() if r.status == "loaded") == n_files
    return len(tracker.getJobIdsForGroup(group))


def test_ingest_job_count_does_not_grow_with_files(spark):
    assert _jobs_for(spark, 40) == _jobs_for(spark, 200)


ROWS = "StoreID string, StoreName string, City string, Region string, ingestion_ts timestamp"


def _versions(df):
    return sorted(repr((r.StoreID, r.Region, r["__START_AT"], r["__END_AT"])) for r in df.collect())


def test_incremental_history_equals_full_build_for_random_splits(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (rng.choice(["S1", "S2", "S3", None]), "n", "c", rng.choice(["A", "B", None, ""]), base + dt.timedelta(hours=rng.randrange(30)))
        for _ in range(120)
    ]
    full = _versions(scd2(spark.createDataFrame(rows, ROWS), "StoreID", STORES.attributes))
    for trial in range(3):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        cuts = sorted(rng.sample(range(1, len(rows)), 3))
        parts = [shuffled[i:j] for i, j in zip([0] + cuts, cuts + [len(rows)])]
        tables = Tables(spark, fresh_dir(spark, f"test-prop-{trial}"))
        for part in parts + [parts[0]]:
            fold_history(tables, "h", STORES, spark.createDataFrame(part, ROWS))
        assert _versions(read_history(tables, "h")) == full
