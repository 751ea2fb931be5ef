"""Change jobs: validated batches applied to the published trial snapshot.

Each job judges its batches, publishes the changed tables and the decisions as
a new complete snapshot, and returns a DataFrame read back from what was
written. The snapshot it started from is never overwritten. Jobs that take a
``base`` build on the snapshot at that path instead of the delivered one, so
changes can follow from each other; see ``publish_changes``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.operators import changes, ledger, treatments
from seedbank.operators.difference import diff_trials
from seedbank.operators.imports import import_trials
from seedbank.operators.replay import replay_changes
from seedbank.plans.snapshot import (
    highest_delivered_id,
    highest_id,
    highest_treatment_id,
    publish_changes,
    snapshot_path,
    table_paths,
    trial_snapshot,
)
from seedbank.plans.trial_jobs import normalized_op, transfer_requests
from seedbank.sources.trials import read_table
from seedbank.trials import TEST, TREATMENT, TRIAL_TABLES

UPDATE_RUN = "update_run"

# Stand-in changes that exercise the guarded jobs on delivered data.
REPEATED_TEST_DIVISOR = 10
NEW_CONTROL_DIVISOR = 97
LATER_START_DIVISOR = 89
LATER_START_DAYS = 30
DELETED_TREATMENT_DIVISOR = 53
RESCHEDULED_DIVISOR = 43
RESCHEDULED_DAYS = 7
REPEATED_TREATMENT_DIVISOR = 47
RENAMES = {"moisture": {"deionized water": "water (deionized)"}, "light": {"white LED": "LED, white"}}


def _publish(
    spark: SparkSession, dataset: str, source_dir: str, tables: dict[str, DataFrame], base: str | None = None
) -> dict[str, DataFrame]:
    return publish_changes(spark, dataset, source_dir, tables, base)[1]


def _requests(spark: SparkSession, source_dir: str, op: str) -> DataFrame:
    return transfer_requests(spark, source_dir).where(F.col("op") == op)


def guarded_transfer_insert(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    t = trial_snapshot(spark, base or source_dir)
    decisions, transfer = changes.guarded_transfer_insert(t, _requests(spark, source_dir, "insert"))
    return _publish(spark, "transfer_insert", source_dir, {"decisions": decisions, "germ_transfer": transfer}, base)[
        "decisions"
    ]


def guarded_transfer_update(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    t = trial_snapshot(spark, base or source_dir)
    decisions, transfer = changes.guarded_transfer_update(t, _requests(spark, source_dir, "update"))
    return _publish(spark, "transfer_update", source_dir, {"decisions": decisions, "germ_transfer": transfer}, base)[
        "decisions"
    ]


def guarded_transfer_delete(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    t = trial_snapshot(spark, base or source_dir)
    decisions, transfer = changes.guarded_transfer_delete(t, _requests(spark, source_dir, "delete"))
    return _publish(spark, "transfer_delete", source_dir, {"decisions": decisions, "germ_transfer": transfer}, base)[
        "decisions"
    ]


def transfer_request_apply(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    t = trial_snapshot(spark, base or source_dir)
    decisions, transfer = changes.apply_transfer_requests(t, transfer_requests(spark, source_dir))
    transfer = transfer.select("test_id", "source_id", "target_id", "seed_number")
    return _publish(spark, "transfer_requests", source_dir, {"decisions": decisions, "germ_transfer": transfer}, base)[
        "germ_transfer"
    ]


def guarded_treatment_update(spark: SparkSession, source_dir: str) -> DataFrame:
    t = trial_snapshot(spark, source_dir)
    ids = F.col("id")
    stand_in = t.treatment.where((ids % NEW_CONTROL_DIVISOR == 0) | (ids % LATER_START_DIVISOR == 0)).select(
        "id",
        F.when(ids % NEW_CONTROL_DIVISOR == 0, F.lit(True)).alias("control"),
        F.when(ids % LATER_START_DIVISOR == 0, F.col("start_day") + LATER_START_DAYS).alias("start_day"),
    )
    decisions, treatment = changes.guarded_treatment_update(t, stand_in)
    return _publish(spark, "treatment_update", source_dir, {"decisions": decisions, "germ_treatment": treatment})[
        "decisions"
    ]


def cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    t = trial_snapshot(spark, source_dir)
    doomed = t.treatment.where(F.col("id") % DELETED_TREATMENT_DIVISOR == 0).select("id")
    decisions, after = changes.cascade_delete(t, doomed)
    tables = {"decisions": decisions, **{name: after.table(name) for name in
                                          ("germ_treatment", "germ_inventory", "germ_transfer", "germ_count")}}
    return _publish(spark, "cascade_delete", source_dir, tables)["decisions"]


def cascade_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    t = trial_snapshot(spark, source_dir)
    try:
        after = changes.cascade_rename(t, RENAMES)
    except changes.ChangeRefused:
        after = t
    written = _publish(
        spark, "cascade_rename", source_dir,
        {"germ_treatment": after.treatment, "germ_moisture": after.moisture, "germ_light": after.light},
    )
    return written["germ_treatment"].select("id", "moisture", "substrate", "day_light")


def assign_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids for copies of every treatment of the tests whose id is divisible by 10.

    Ids start above the largest id of any snapshot published so far, so that an id whose
    treatment was deleted between two deliveries is not given out again. The copies are a
    proposal and are not written to the treatment table; running the job again proposes the
    same ids.
    """
    t = trial_snapshot(spark, source_dir)
    base = highest_treatment_id(spark, source_dir)
    new_rows = t.treatment.where(F.col("test_id") % REPEATED_TEST_DIVISOR == 0).withColumnRenamed("id", "original_id")
    numbered = changes.assign_identity(spark, base, new_rows, ["test_id", "start_day", "original_id"],
                                       id_column="new_id")
    return _publish(spark, "treatment_ids", source_dir, {"proposed": numbered.select("original_id", "new_id")})["proposed"]


def count_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "count_feed")


def count_feed_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    t = trial_snapshot(spark, source_dir)
    merged = changes.count_feed_merge(t, count_feed(spark, source_dir))
    return _publish(spark, "count_merge", source_dir, {"germ_count": merged})["germ_count"]


def guarded_count_insert(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    t = trial_snapshot(spark, base or source_dir)
    decisions, counts = changes.guarded_count_insert(t, count_feed(spark, source_dir))
    return _publish(spark, "count_insert", source_dir, {"decisions": decisions, "germ_count": counts}, base)["decisions"]


def inventory_change(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    """Judge the seed-lot requests per trial and write the inventory with the admitted ones applied."""
    t = trial_snapshot(spark, base or source_dir)
    requests = read_table(spark, source_dir, "inventory_request").withColumn("op", normalized_op())
    decisions, inventory = changes.inventory_change(t, requests.where(F.col("op").isin("insert", "delete")))
    return _publish(spark, "inventory_change", source_dir, {"decisions": decisions, "germ_inventory": inventory}, base)["decisions"]


def trial_change_replay(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    """Replay all seed-lot, transfer and count changes in time order and publish the trials they leave.

    The broken rule of each rejected change is written beside the snapshot, in ``outcomes``.
    """
    t = trial_snapshot(spark, base or source_dir)
    lots = read_table(spark, source_dir, "inventory_request").withColumn("op", normalized_op())
    outcomes, after = replay_changes(t, lots, transfer_requests(spark, source_dir), count_feed(spark, source_dir))
    tables = {"outcomes": outcomes, "germ_inventory": after.inventory, "germ_transfer": after.transfer, "germ_count": after.counts}
    return _publish(spark, "change_replay", source_dir, tables, base)["outcomes"].select("log", "change_id", "outcome")


def guarded_count_correction(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    """Correct stored counts from the feed and add new ones, a trial's changes whole or not at all."""
    t = trial_snapshot(spark, base or source_dir)
    decisions, counts = changes.guarded_count_correction(t, count_feed(spark, source_dir))
    return _publish(spark, "count_correction", source_dir, {"decisions": decisions, "germ_count": counts}, base)["decisions"]


def treatment_change(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    """Start some treatments a week later under half-day light, and repeat others as new treatments."""
    t = trial_snapshot(spark, base or source_dir)
    ids = F.col("id")
    updated = t.treatment.where(ids % RESCHEDULED_DIVISOR == 0).withColumns(
        {"start_day": F.col("start_day") + RESCHEDULED_DAYS, "day_length": F.lit(12)}
    )
    repeated = t.treatment.where(ids % REPEATED_TREATMENT_DIVISOR == 0).withColumn("day_light", F.lower("day_light")).drop("id")
    top = max(highest_treatment_id(spark, source_dir), highest_id([t.treatment]))
    decisions, treatment = treatments.change_treatments(t, updated, repeated, top)
    return _publish(spark, "treatment_change", source_dir, {"decisions": decisions, "germ_treatment": treatment}, base)["decisions"]


def trial_import(spark: SparkSession, source_dir: str, delivery: str | None = None, base: str | None = None) -> DataFrame:
    """Add the trials of the folder ``delivery`` to the existing ones, each whole or not at all.

    By default the existing trials arrive once more, as if new. The delivered and new ids of imported
    tests and treatments are written beside the snapshot, in ``ids``.
    """
    t = trial_snapshot(spark, base or source_dir)
    delivered = trial_snapshot(spark, delivery or source_dir)
    tops = [max(highest_delivered_id(spark, source_dir, name), highest_id([t.table(name)])) for name in (TEST, TREATMENT)]
    decisions, ids, after = import_trials(t, delivered, *tops)
    return _publish(spark, "trial_import", source_dir, {"decisions": decisions, "ids": ids, **after.tables()}, base)["decisions"]


def trial_update_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the waiting seed-lot, transfer and count changes, each step on the snapshot the one before published."""
    t, base, steps = trial_snapshot(spark, source_dir), None, []
    lots = read_table(spark, source_dir, "inventory_request").withColumn("op", normalized_op())
    judged = {
        "lots": lambda: changes.inventory_change(t, lots.where(F.col("op").isin("insert", "delete"))),
        "transfers": lambda: changes.apply_transfer_requests(t, transfer_requests(spark, source_dir)),
        "counts": lambda: changes.guarded_count_correction(t, count_feed(spark, source_dir)),
    }
    for (step, judge), table in zip(judged.items(), ("germ_inventory", "germ_transfer", "germ_count"), strict=True):
        decisions, changed = judge()
        base, written = publish_changes(spark, UPDATE_RUN, source_dir, {"decisions": decisions, table: changed}, base)
        t = trial_snapshot(spark, base)
        left = ledger.seed_status(t).groupBy("test_id").agg(F.sum("available").alias("available"))
        steps.append(written["decisions"].join(left, "test_id", "left").select(F.lit(step).alias("step"), "test_id", "admitted", "available"))
    return reduce(DataFrame.unionByName, steps)


def snapshot_diff(spark: SparkSession, source_dir: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """The trial rows that differ between two snapshots, by their paths.

    By default the delivered snapshot and the last one of ``trial_update_run``, which runs if it never has.
    """
    if new is None:
        if storage.latest(spark, UPDATE_RUN, source_dir) is None:
            trial_update_run(spark, source_dir)
        new = storage.latest(spark, UPDATE_RUN, source_dir)
    paths = [table_paths(spark, snapshot_path(spark, p or source_dir)) for p in (old, new)]
    changed = [name for name in TRIAL_TABLES if paths[0][name] != paths[1][name]]
    return diff_trials(trial_snapshot(spark, old or source_dir), trial_snapshot(spark, new), changed)
