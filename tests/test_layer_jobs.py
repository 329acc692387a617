"""Silver and gold jobs write the tables their reports describe; increments equal full builds."""

import pytest

from strata.plans import queries as q
from strata.plans import queries_sql as sql
from strata.sources.tables import Tables
from tests.compare import assert_same_rows, duck, spark_rows


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(data_root / "odd")


@pytest.mark.parametrize(
    "fn,text",
    [
        (q.scd2_customers_incremental, sql.SCD2_CUSTOMERS_SQL),
        (q.scd2_products_incremental, sql.SCD2_PRODUCTS_SQL),
        (q.scd2_stores_incremental, sql.SCD2_STORES_SQL),
    ],
)
def test_incremental_history_equals_full_build(spark, odd_dir, fn, text):
    assert_same_rows(spark_rows(fn(spark, odd_dir)), duck(odd_dir, text))


class StoppingTables(Tables):
    """Tables whose job is stopped, for the test, at one of its writes."""

    def __init__(self, spark, root, writes):
        super().__init__(spark, root)
        self.left = writes

    def _write(self, *args):
        self.left -= 1
        if self.left < 0:
            raise InterruptedError(args[1])
        super()._write(*args)


def test_reports_are_published_and_replaced(spark, odd_dir):
    rows = [q.region_highest_sales(spark, odd_dir).count() for _ in range(2)]
    assert rows[0] == rows[1] == Tables(spark, q.reports_dir(spark)).read("region_highest_sales").count()
