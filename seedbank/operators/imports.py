"""Adding whole trials from another delivery to the existing ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.operators import audits, ledger
from seedbank.operators.changes import assign_identity
from seedbank.trials import Trials

# Rules that a delivered trial can fail, in the order they are tested.
IMPORT_RULES = ("V8", "V10", "V9", "V11")


def failing_tests(t: Trials) -> DataFrame:
    """The first import rule that each test breaks: test_id, first_rule; tests that break none are absent."""
    start = t.treatment.select("id", "start_day", "control").hint("merge")
    ends = t.transfer.join(start.toDF("source_id", "_source_day", "_source_control"), "source_id").join(
        start.toDF("target_id", "_target_day", "_target_control"), "target_id"
    )
    broken = {
        "V8": ends.where("_source_control or _target_control"),
        "V10": audits.overdrawn_tests(t),
        "V9": ends.where("_source_day >= _target_day"),
        "V11": audits.counts_on_overdrawn_days(t.counts, t.treatment, ledger.seed_status_timeline(t)),
    }
    found = [broken[rule].select("test_id", F.lit(n).alias("_rule")) for n, rule in enumerate(IMPORT_RULES)]
    rules = F.array(*[F.lit(rule) for rule in IMPORT_RULES])
    return reduce(DataFrame.unionByName, found).groupBy("test_id").agg(F.min("_rule").alias("_rule")).select(
        "test_id", F.get(rules, F.col("_rule")).alias("first_rule")
    )


def import_trials(t: Trials, delivered: Trials, top_test: int, top_treatment: int) -> tuple[DataFrame, DataFrame, Trials]:
    """Add the delivered trials that break no rule, each whole, under ids above the given highest ones.

    Both bundles are clean by themselves; ids of one mean nothing in the other. Seed lots keep their
    ids, which are those of the seed bank, and so do the names of growing conditions: a name that the
    existing trials lack comes along. Returns a decision per delivered trial, the new id of every
    imported test and treatment (kind, delivered_id, new_id), and all trials after the import.
    """
    spark = t.test.sparkSession
    # New ids and failed rules grow with the delivery, so joins with them sort both sides and nothing is broadcast.
    failing = storage.materialize(failing_tests(delivered), "import-rules").hint("merge")
    admitted = delivered.test.select(F.col("id").alias("delivered_id")).join(
        failing.select(F.col("test_id").alias("delivered_id")), "delivered_id", "left_anti"
    )
    tests = storage.materialize(assign_identity(spark, top_test, admitted, ["delivered_id"], "new_id"), "import-tests").hint("merge")
    known = tests.select(F.col("delivered_id").alias("test_id"))
    arriving = delivered.treatment.join(known, "test_id", "left_semi").select(F.col("id").alias("delivered_id"), "test_id")
    treatments = storage.materialize(
        assign_identity(spark, top_treatment, arriving, ["test_id", "delivered_id"], "new_id"), "import-treatments"
    ).hint("merge")

    def renumbered(rows: DataFrame, ids: DataFrame, *columns: str) -> DataFrame:
        """The rows of imported trials, with new ids in these columns."""
        for column in columns:
            rows = rows.join(ids.select(F.col("delivered_id").alias(column), F.col("new_id").alias("_new")), column).withColumn(column, F.col("_new")).drop("_new")
        return rows

    def extended(names: DataFrame, arriving_names: DataFrame, column: str) -> DataFrame:
        used = delivered.treatment.join(known, "test_id", "left_semi").select(F.col(column).alias("name")).distinct()
        return names.unionByName(arriving_names.join(used, "name", "left_semi").join(names, "name", "left_anti"))

    after = Trials(
        test=t.test.unionByName(renumbered(delivered.test, tests, "id")),
        moisture=extended(t.moisture, delivered.moisture, "moisture"),
        substrate=extended(t.substrate, delivered.substrate, "substrate"),
        light=extended(t.light, delivered.light, "day_light"),
        treatment=t.treatment.unionByName(renumbered(renumbered(delivered.treatment, tests, "test_id"), treatments, "id")),
        inventory=t.inventory.unionByName(renumbered(delivered.inventory, treatments, "treatment_id")),
        transfer=t.transfer.unionByName(renumbered(renumbered(delivered.transfer, tests, "test_id"), treatments, "source_id", "target_id")),
        counts=t.counts.unionByName(renumbered(delivered.counts, treatments, "treatment_id")),
    )
    # Rows are counted per treatment first, so that the large tables meet one row each.
    sizes = delivered.treatment.select("test_id", F.col("id").alias("treatment_id"))
    for name, rows in (("inventory_rows", delivered.inventory), ("counts", delivered.counts)):
        sizes = sizes.join(rows.groupBy("treatment_id").agg(F.count(F.lit(1)).alias(name)).hint("merge"), "treatment_id", "left")
    sizes = sizes.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("treatments"), F.sum("inventory_rows").alias("inventory_rows"), F.sum("counts").alias("counts")
    ).hint("merge")
    transfers = delivered.transfer.groupBy("test_id").agg(F.count(F.lit(1)).alias("transfers")).hint("merge")
    decisions = (
        delivered.test.select(F.col("id").alias("test_id"))
        .join(tests.select(F.col("delivered_id").alias("test_id"), F.col("new_id").alias("new_test_id")), "test_id", "left")
        .join(sizes, "test_id", "left").join(transfers, "test_id", "left").join(failing, "test_id", "left")
        .select(
            "test_id", "new_test_id",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("treatments", "inventory_rows", "transfers", "counts")],
            F.col("first_rule").isNull().alias("admitted"), "first_rule",
        )
    )
    ids = tests.select(F.lit("test").alias("kind"), "delivered_id", "new_id").unionByName(
        treatments.select(F.lit("treatment").alias("kind"), "delivered_id", "new_id")
    )
    return decisions, ids, after
