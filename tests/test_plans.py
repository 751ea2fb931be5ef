"""Physical plans stay in the JVM, avoid Cartesian products and push filters to the scan."""

import pytest

from seedbank.operators import analytics, audits, ledger
from seedbank.plans import trial_jobs
from seedbank.plans.snapshot import trial_snapshot
from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda t: ledger.seed_status(t),
    lambda t: ledger.seed_status(t, day=60),
    lambda t: ledger.seed_status_timeline(t),
    lambda t: analytics.germination_curve(t),
    lambda t: audits.audit_overcount(t),
    lambda t: audits.audit_control_transfers(t),
])
def test_no_python_or_cartesian(spark, build):
    text = plan(build(trial_snapshot(spark, data_dir("sf0.001"))))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_day_filter_reaches_the_counts_scan(spark):
    df = ledger.seed_status(trial_snapshot(spark, data_dir("sf0.001")), day=60)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(count_day), LessThanOrEqual(count_day,60)" in text


def test_scan_reads_only_needed_columns(spark):
    df = trial_jobs.lot_usage(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "ReadSchema: struct<treatment_id:bigint,test_id:bigint>" in text or "ReadSchema: struct<id:bigint,test_id:bigint>" in text
