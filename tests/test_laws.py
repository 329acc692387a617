"""Laws that hold for any input: partitioning does not change results, and every history
has one open version per key with no gaps or overlaps."""

from strata.operators.conform import conform
from strata.plans import layers
from strata.plans import queries as q
from strata.spec import CUSTOMERS, TRANSACTIONS


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = str(data_root / "odd")
    raw_c = q.read_table(spark, d, "customers_raw")
    raw_t = q.read_table(spark, d, "transactions_raw")
    one = layers.history(conform(raw_c.coalesce(1), CUSTOMERS), CUSTOMERS)
    many = layers.history(conform(raw_c.repartition(7), CUSTOMERS), CUSTOMERS)
    assert _rows(one) == _rows(many)
    a = layers.dedup_latest(conform(raw_t.coalesce(1), TRANSACTIONS))
    b = layers.dedup_latest(conform(raw_t.repartition(11), TRANSACTIONS))
    assert _rows(a) == _rows(b)


def test_history_laws_hold_on_delivered_data(spark, data_root):
    for folder in ("sf0.01", "odd"):
        for r in q.scd2_version_summary(spark, str(data_root / folder)).collect():
            assert r.bad_keys == 0 and r.open_count == r.key_count, (folder, r)
