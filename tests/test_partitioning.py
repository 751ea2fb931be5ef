"""Results do not depend on how many partitions the shuffles use."""

from seedbank.operators import analytics, ledger, lineage
from seedbank.plans.snapshot import trial_snapshot
from conftest import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_results_with_other_partition_counts(spark):
    t = trial_snapshot(spark, data_dir("odd"))
    builds = {
        "status": lambda: ledger.seed_status(t),
        "timeline": lambda: ledger.seed_status_timeline(t),
        "curve": lambda: analytics.germination_curve(t),
        "methods": lambda: lineage.longest_method(t),
    }
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {name: rows(build()) for name, build in builds.items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["3"] == results["17"]
