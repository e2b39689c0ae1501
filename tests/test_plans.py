"""Physical plans: the layers stay JVM-side, push filters into the scan and never build all pairs."""

import pytest

from ledgerlake import jobs

LAYER_JOBS = [
    "silver_customers",
    "silver_accounts",
    "silver_transactions",
    "gold_transactions_flagged",
    "gold_account_summary",
    "gold_customer_risk",
    "daily_fraud_summary",
    "rescored_transactions_flagged",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAYER_JOBS)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_silver_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.silver_transactions(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(account_id), IsNotNull(amount)" in scan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.daily_fraud_summary(spark, f"{data_dir}/sf0.001"))
    for line in plan.split("\n"):
        if "FileScan parquet" in line and "raw_transactions" in line:
            schema = line.split("ReadSchema: ")[1]
            assert "merchant_name" not in schema and "avg_account_amount" not in schema


def test_rankings_limit_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.merchant_volume_ranking(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def _ancestors(lines, index):
    """Operator names above line ``index`` in an indented plan, nearest first."""
    depth = len(lines[index]) - len(lines[index].lstrip(" :+-"))
    out = []
    for line in reversed(lines[:index]):
        d = len(line) - len(line.lstrip(" :+-"))
        if d < depth:
            out.append(line.strip(" :+-*()0123456789").split(" ")[0].split("(")[0])
            depth = d
    return out


@pytest.mark.parametrize(
    "name", ["gold_account_summary", "gold_customer_risk", "daily_fraud_summary", "fraud_by_account_type", "orphan_transactions"]
)
def test_transactions_are_aggregated_before_any_join(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    lines = _plan(df).split("\n")
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "raw_transactions" in line]
    assert scans
    for i in scans:
        above = _ancestors(lines, i)
        first_join = next((k for k, op in enumerate(above) if "Join" in op), None)
        if first_join is not None:
            assert any(op == "HashAggregate" for op in above[:first_join]), above
