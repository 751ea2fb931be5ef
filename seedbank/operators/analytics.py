"""Germination analytics over the clean snapshot.

All of these are grouped aggregates or windows over one treatment's counts.
Per-treatment windows hold at most one row per count day of the treatment, so
their size is set by the length of a trial, not by the volume of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedbank.operators import ledger
from seedbank.trials import Trials


def germination_curve(t: Trials, status: DataFrame | None = None) -> DataFrame:
    """Cumulative germination per count of every treatment with a status row.

    Columns: test_id, id, count_day, cumulative, fraction (of the final total; NULL for a zero total).
    """
    status = ledger.seed_status(t) if status is None else status
    totals = status.select("test_id", "id", "total")
    per_day = t.counts.groupBy(F.col("treatment_id").alias("id"), "count_day").agg(
        F.sum(F.col("germinated").cast("bigint")).alias("g")
    )
    running = Window.partitionBy("id").orderBy("count_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = per_day.join(totals, "id").withColumn("cumulative", F.sum("g").over(running))
    return curve.select(
        "test_id", "id", "count_day", "cumulative",
        F.try_divide(F.col("cumulative").cast("double"), F.col("total").cast("double")).alias("fraction"),
    )


def germination_timing(t: Trials) -> DataFrame:
    """First day with germination and the day half of the final germination was reached.

    Columns: test_id, id, first_day, half_day, final, for treatments whose counts sum above 0.
    """
    per_day = t.counts.groupBy("treatment_id", "count_day").agg(F.sum(F.col("germinated").cast("bigint")).alias("g"))
    w = Window.partitionBy("treatment_id")
    running = w.orderBy("count_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = per_day.select(
        "treatment_id", "count_day", "g",
        F.sum("g").over(running).alias("cum"),
        F.sum("g").over(w).alias("final"),
    )
    timing = scored.groupBy("treatment_id").agg(
        F.min(F.when(F.col("g") > 0, F.col("count_day"))).alias("first_day"),
        F.min(F.when(F.col("cum") * 2 >= F.col("final"), F.col("count_day"))).alias("half_day"),
        F.max("final").alias("final"),
    ).where(F.col("final") > 0)
    tests = t.treatment.select(F.col("id").alias("treatment_id"), "test_id")
    return timing.join(tests, "treatment_id").select(
        "test_id", F.col("treatment_id").alias("id"), "first_day", "half_day", "final"
    )


def test_summary(t: Trials) -> DataFrame:
    """One line per test: treatments, controls, seeds stocked, transfers, seeds germinated, time span."""
    tests = t.test.select(F.col("id").alias("test_id")).distinct()
    tr = t.treatment.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("treatments"),
        F.count(F.when(F.col("control"), 1)).alias("controls"),
        F.max("start_day").alias("last_start"),
    )
    test_of = t.treatment.select(F.col("id").alias("treatment_id"), "test_id")
    stocked = (
        t.inventory.groupBy("treatment_id").agg(F.sum(F.col("seed_number").cast("bigint")).alias("s"))
        .join(test_of, "treatment_id").groupBy("test_id").agg(F.sum("s").alias("stocked"))
    )
    transfers = t.transfer.groupBy("test_id").agg(F.count(F.lit(1)).alias("transfers"))
    counted = (
        t.counts.groupBy("treatment_id").agg(
            F.sum(F.col("germinated").cast("bigint")).alias("g"), F.max("count_day").alias("c")
        )
        .join(test_of, "treatment_id").groupBy("test_id").agg(
            F.sum("g").alias("germinated"), F.max("c").alias("last_count")
        )
    )
    return (
        tests.join(tr, "test_id", "left").join(stocked, "test_id", "left")
        .join(transfers, "test_id", "left").join(counted, "test_id", "left")
        .select(
            "test_id",
            F.coalesce("treatments", F.lit(0)).cast("bigint").alias("treatments"),
            F.coalesce("controls", F.lit(0)).cast("bigint").alias("controls"),
            F.coalesce("stocked", F.lit(0)).cast("bigint").alias("stocked"),
            F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers"),
            F.coalesce("germinated", F.lit(0)).cast("bigint").alias("germinated"),
            F.col("last_start").cast("int").alias("last_start"),
            F.col("last_count").cast("int").alias("last_count"),
        )
    )


def control_baseline(t: Trials, viability: DataFrame | None = None) -> DataFrame:
    """Per test, pooled germination of controls against that of the treated treatments."""
    viability = ledger.viability(t) if viability is None else viability
    flagged = viability.join(t.treatment.select("id", "control"), "id")

    def pooled(is_control: bool, prefix: str):
        cond = F.col("control") if is_control else ~F.col("control")
        seeds = F.coalesce(F.sum(F.when(cond, F.col("total"))), F.lit(0)).cast("bigint")
        germ = F.coalesce(F.sum(F.when(cond, F.col("germinated"))), F.lit(0)).cast("bigint")
        return [seeds.alias(f"{prefix}_seeds"), germ.alias(f"{prefix}_germinated")]

    def rate(prefix: str):
        return F.try_divide(F.col(f"{prefix}_germinated").cast("double"), F.col(f"{prefix}_seeds").cast("double"))

    out = flagged.groupBy("test_id").agg(*pooled(True, "control"), *pooled(False, "treated"))
    return out.select(
        "test_id", "control_seeds", "control_germinated",
        F.when(F.col("control_seeds") != 0, rate("control")).alias("control_rate"),
        "treated_seeds", "treated_germinated",
        F.when(F.col("treated_seeds") != 0, rate("treated")).alias("treated_rate"),
    )


CONDITION_COLUMNS = ("moisture", "substrate", "day_light", "day_length", "day_temp", "night_temp", "control")


def viability_by_condition(t: Trials, viability: DataFrame | None = None) -> DataFrame:
    """Seeds, germination and rates per combination of growing conditions."""
    viability = ledger.viability(t) if viability is None else viability
    rows = viability.join(t.treatment.select("id", *CONDITION_COLUMNS), "id")
    return rows.groupBy(*CONDITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("treatments"),
        F.sum("total").cast("bigint").alias("seeds"),
        F.sum("germinated").cast("bigint").alias("germinated"),
        F.avg("viable").alias("mean_viable"),
    ).select(
        *CONDITION_COLUMNS, "treatments", "seeds", "germinated",
        F.try_divide(F.col("germinated").cast("double"), F.col("seeds").cast("double")).alias("pooled"),
        "mean_viable",
    )


def approx_viability_quantiles(t: Trials, viability: DataFrame | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of viability per moisture.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so no group is ever gathered into one task. With the
    default accuracy the relative rank error is at most 1/10000.
    """
    viability = ledger.viability(t) if viability is None else viability
    rows = viability.where(F.col("viable").isNotNull()).join(t.treatment.select("id", "moisture"), "id")
    q = F.percentile_approx("viable", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("moisture").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "moisture", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def overdrawn_periods(timeline: DataFrame) -> DataFrame:
    """Day ranges in which a treatment held negative available seeds: test_id, id, from_day, to_day, available."""
    return timeline.where(F.col("available") < 0).select(
        "test_id", "id", F.col("day").alias("from_day"), F.col("next_day").alias("to_day"), "available"
    )


def lot_usage(t: Trials) -> DataFrame:
    """Per stored lot: tests and treatments it stocked and the seeds it supplied."""
    tests = t.treatment.select(F.col("id").alias("treatment_id"), "test_id")
    return t.inventory.join(tests, "treatment_id", "left").groupBy("inventory_id").agg(
        F.countDistinct("test_id").alias("tests"),
        F.countDistinct("treatment_id").alias("treatments"),
        F.coalesce(F.sum(F.col("seed_number").cast("bigint")), F.lit(0)).alias("seeds"),
    )
