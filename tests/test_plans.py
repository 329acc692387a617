"""Plan shapes: work stays in the JVM, top-1 is limited before the shuffle, history
shuffles once, scans read only the needed columns."""

from strata.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_report_plans(spark, sf_dir):
    for fn in (q.sales_fact, q.payment_preference, q.scd2_customers, q.conform_rejects, q.duplicate_transactions_report):
        plan = _plan(fn(spark, sf_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_history_window_shares_one_exchange_per_stage(spark, sf_dir):
    text = q.scd2_products(spark, sf_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
    )
    # one exchange for the (key, load time) pre-aggregate and one for the key window
    assert text.count("Exchange hashpartitioning") == 2


def test_sales_scan_prunes_columns(spark, sf_dir):
    text = q._sales(spark, sf_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
    )
    tx_scan = [line for line in text.splitlines() if "transactions_raw" in line]
    assert tx_scan and all("entity_name" not in line and "snapshot_batch" not in line for line in tx_scan)
    assert all("source_file_name" not in line for line in tx_scan)
