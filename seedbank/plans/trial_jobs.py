"""Trial jobs: each takes a Spark session and the folder of the source tables.

Jobs that work on clean data read the latest published snapshot of that
folder (loading one first if none exists). Audits of delivered data read the
source tables as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.functions.sql import register_seed_status
from seedbank.operators import analytics, audits, germination, ledger, lineage
from seedbank.plans.snapshot import quarantined, read_snapshot, snapshot_path, trial_snapshot
from seedbank.plans.snapshot import load_trials as load_trials
from seedbank.sources.trials import read_raw_trials, read_table
from seedbank.trials import Trials

AS_OF_DAY = 60


def trial_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the snapshot load set aside: table_name, row_key, rule, copies and the row as JSON text.

    Lets a data team see what to fix in a delivery. Read from the quarantined
    partition of every table of the current snapshot.
    """
    from functools import reduce

    from seedbank.operators.audits import row_key
    from seedbank.trials import KEYS, SCHEMAS, TRIAL_TABLES

    parts = []
    for name in TRIAL_TABLES:
        rows = quarantined(spark, source_dir, name)
        parts.append(rows.select(
            F.lit(name).alias("table_name"),
            row_key(KEYS[name]).alias("row_key"),
            "rule",
            F.col("copies").cast("bigint").alias("copies"),
            F.to_json(F.struct(*SCHEMAS[name].fieldNames())).alias("row"),
        ))
    return reduce(DataFrame.unionByName, parts)


def seed_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.ledger(trial_snapshot(spark, source_dir))


def seed_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.seed_flows(trial_snapshot(spark, source_dir))


def germination_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.germination_totals(trial_snapshot(spark, source_dir))


def seed_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.seed_status(trial_snapshot(spark, source_dir))


def seed_status_asof(spark: SparkSession, source_dir: str, day: int = AS_OF_DAY) -> DataFrame:
    return ledger.seed_status(trial_snapshot(spark, source_dir), day=day)


def seed_status_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.seed_status_timeline(trial_snapshot(spark, source_dir))


def viability(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.viability(trial_snapshot(spark, source_dir))


def seed_status_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.seed_status_compat(trial_snapshot(spark, source_dir))


def viability_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.viability_compat(trial_snapshot(spark, source_dir))


def _published(spark: SparkSession, source_dir: str, dataset: str, compute: Callable[[Trials], DataFrame]) -> tuple[Trials, DataFrame]:
    """The snapshot, and a table derived from it, computed once per snapshot version."""
    snapshot = snapshot_path(spark, source_dir)
    t = read_snapshot(spark, snapshot)
    path = storage.latest(spark, dataset, snapshot)
    if path is None:
        version, path = storage.new_version_path(spark, dataset, snapshot)
        storage.write_table(compute(t), f"{path}/paths")
        storage.publish(spark, dataset, snapshot, version, path)
    return t, spark.read.parquet(f"{path}/paths")


def _methods(spark: SparkSession, source_dir: str) -> tuple[Trials, DataFrame]:
    return _published(spark, source_dir, "methods-v1", lineage.longest_method)


def terminal_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.terminal_treatments(trial_snapshot(spark, source_dir))


def lineage_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir, "lineage-v1", lineage.lineage_paths)[1]


def longest_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return _methods(spark, source_dir)[1]


def treatment_descendants(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.treatment_descendants(trial_snapshot(spark, source_dir))


def transfer_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.transfer_cycles(read_raw_trials(spark, source_dir).transfer)


def seed_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.seed_provenance(trial_snapshot(spark, source_dir))


def method_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    t, methods = _methods(spark, source_dir)
    return lineage.method_outcomes(t, methods, ledger.seed_status(t))


def method_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    t, methods = _methods(spark, source_dir)
    outcomes = lineage.method_outcomes(t, methods, ledger.seed_status(t))
    return lineage.method_sequences(t, outcomes, methods)


def lot_germination(spark: SparkSession, source_dir: str) -> DataFrame:
    return germination.lot_germination(trial_snapshot(spark, source_dir))


def germination_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    return germination.germination_effects(trial_snapshot(spark, source_dir))


def germination_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.germination_curve(trial_snapshot(spark, source_dir))


def germination_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.germination_timing(trial_snapshot(spark, source_dir))


def test_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.test_summary(trial_snapshot(spark, source_dir))


def control_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.control_baseline(trial_snapshot(spark, source_dir))


def viability_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.viability_by_condition(trial_snapshot(spark, source_dir))


def approx_viability_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_viability_quantiles(trial_snapshot(spark, source_dir))


def overdrawn_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.overdrawn_periods(ledger.seed_status_timeline(trial_snapshot(spark, source_dir)))


def lot_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lot_usage(trial_snapshot(spark, source_dir))


# Audits of the tables as delivered.


def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_not_null_all(read_raw_trials(spark, source_dir))


def audit_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_unique_keys(read_raw_trials(spark, source_dir))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_foreign_keys(read_raw_trials(spark, source_dir))


def audit_same_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_same_test(read_raw_trials(spark, source_dir))


def audit_blank_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_blank_text(read_raw_trials(spark, source_dir))


def audit_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_non_negative(read_raw_trials(spark, source_dir))


def audit_photoperiod(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_photoperiod(read_raw_trials(spark, source_dir))


def audit_control_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_control_transfers(read_raw_trials(spark, source_dir))


def audit_chronology(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_chronology(read_raw_trials(spark, source_dir))


# Audits of the clean snapshot.


def audit_overdraw(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_overdraw(ledger.seed_status(trial_snapshot(spark, source_dir)))


def audit_overcount(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_overcount(trial_snapshot(spark, source_dir))


def normalized_op(column: str = "op"):
    """A request's operation, trimmed of spaces and lower-cased."""
    return F.lower(F.btrim(F.col(column), F.lit(" ")))


def transfer_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "transfer_request").withColumn("op", normalized_op())


def audit_transfer_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    deletes = transfer_requests(spark, source_dir).where(F.col("op") == "delete")
    return audits.audit_transfer_removal(trial_snapshot(spark, source_dir), deletes)


def trial_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every audit in one report, written as a table and returned from the written copy.

    The delivered tables are loaded first, so that the audits of the clean snapshot judge the same delivery.
    """
    load_trials(spark, source_dir)
    report = audits.trial_audit_report(read_raw_trials(spark, source_dir), trial_snapshot(spark, source_dir))
    version, path = storage.new_version_path(spark, "audit_report", source_dir)
    out = storage.write_table(report, path)
    storage.publish(spark, "audit_report", source_dir, version, path)
    return out


def seed_status_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seed status as SQL users get it: four calls of the table function, checked against the direct jobs."""
    t = trial_snapshot(spark, source_dir)
    register_seed_status(spark, t)
    final, asof = ledger.seed_status(t), ledger.seed_status(t, AS_OF_DAY)
    test = final.agg(F.min("test_id")).first()[0]
    own = F.col("test_id") == F.lit(test).cast("bigint")
    calls = {
        "final": ("seed_status()", final),
        "asof": (f"seed_status(NULL, {AS_OF_DAY})", asof),
        "test_final": (f"seed_status({test or 'NULL'})", final.where(own)),
        "test_asof": (f"seed_status({test or 'NULL'}, {AS_OF_DAY})", asof.where(own)),
    }
    columns = ["test_id", "id", "total", "germinated", "available"]
    parts = []
    for name, (call, direct) in calls.items():
        rows = storage.materialize(spark.sql(f"SELECT {', '.join(columns)} FROM {call}"), "sql_status")
        direct = direct.select(*(F.col(c).cast("bigint").alias(c) for c in columns))
        if not rows.exceptAll(direct).isEmpty() or not direct.exceptAll(rows).isEmpty():
            raise ValueError(f"{call} differs from the direct job")
        parts.append(rows.select(F.lit(name).alias("call_name"), *columns))
    return reduce(DataFrame.unionByName, parts)
