"""New treatments and changes to any column of existing ones, judged as one batch per test."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.operators.changes import assign_identity, edge_rule_failures, first_failures
from seedbank.plans.snapshot import row_rule
from seedbank.sources.trials import conform
from seedbank.trials import TREATMENT, VOCABULARY_REFERENCES, Trials


def change_treatments(t: Trials, updated: DataFrame, inserted: DataFrame, highest: int) -> tuple[DataFrame, DataFrame]:
    """Replace treatments by the rows in ``updated`` and add those in ``inserted``.

    ``updated`` has all columns; a row whose ``id`` and ``test_id`` no treatment has is left out. ``inserted`` has no ``id``:
    new ids follow ``highest``, the largest ever used, and columns it lacks take their defaults.
    Rules in order: V1, V5, V6 and V7 (a written row breaks a row rule of the table), V3 (its test or one of its
    conditions is not known), V8 (an updated treatment is a control and an end of a transfer) and V9 (a
    transfer touching one no longer moves forward in time).

    Returns the decision per test and the treatments with the admitted batches applied.
    """
    spark = t.treatment.sparkSession
    updated = storage.materialize(conform(updated, TREATMENT).join(t.treatment.select("id", "test_id"), ["id", "test_id"], "left_semi"), "treatments")
    new = assign_identity(spark, highest, inserted, [c for c in ("test_id", "start_day") if c in inserted.columns] or inserted.columns[:1])
    new = storage.materialize(conform(new, TREATMENT), "treatments")
    columns = t.treatment.columns
    written = updated.select(*columns).unionByName(new.select(*columns)).withColumn("_rule", row_rule(TREATMENT))
    unknown = [written.join(t.test.select(F.col("id").alias("test_id")), "test_id", "left_anti")]
    unknown += [written.join(t.table(table).select(F.col("name").alias(c)), c, "left_anti") for c, table in VOCABULARY_REFERENCES]

    def after(changed: DataFrame, added: DataFrame) -> DataFrame:
        kept = t.treatment.join(changed.select("id"), "id", "left_anti").select(*columns)
        return kept.unionByName(changed.select(*columns)).unionByName(added.select(*columns))

    ends = [t.transfer.join(updated.select(F.col("id").alias(end)), end, "left_semi").select(*t.transfer.columns) for end in ("source_id", "target_id")]
    result = t.with_tables(treatment=after(updated, new))
    edges = edge_rule_failures(result, ends[0].unionByName(ends[1]))
    controls = updated.where("control")
    control_ends = [controls.join(t.transfer.select(F.col(end).alias("id")), "id", "left_semi").select("test_id") for end in ("source_id", "target_id")]
    changes = updated.select("test_id", F.lit(1).alias("u")).unionByName(new.select("test_id", F.lit(0).alias("u")))
    batches = changes.groupBy("test_id").agg(
        F.count("*").alias("requests"), F.sum("u").alias("updated"), F.sum(1 - F.col("u")).alias("inserted")
    )
    decided = first_failures(
        batches,
        [
            *((rule, written.where(F.col("_rule") == rule)) for rule in ("V1", "V5", "V6", "V7")),
            ("V3", reduce(DataFrame.unionByName, [u.select("test_id") for u in unknown])),
            ("V8", control_ends[0].unionByName(control_ends[1])),
            ("V9", edges["V9"]),
        ],
    )
    decisions = storage.materialize(
        decided.join(batches.drop("requests"), "test_id").select("test_id", "updated", "inserted", "admitted", "first_rule"), "decisions"
    )
    admitted = decisions.where("admitted").select("test_id")
    return decisions, after(updated.join(admitted, "test_id", "left_semi"), new.join(admitted, "test_id", "left_semi"))
