"""What germination says about the stored lots and about the growing conditions.

A lot's seeds mix with others on their way through a trial, so its germination is an
expectation, and conditions occur together, so their effects are estimated jointly.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbank.operators import audits, ledger
from seedbank.operators.changes import trial_buckets
from seedbank.operators.lineage import rounds
from seedbank.trials import Trials

CONDITIONS = ("moisture", "substrate", "day_light")
MEASURES = ("day_length", "day_temp", "night_temp")
# An effect is that of this many hours or degrees.
MEASURE_UNIT = 10
MAX_STEPS = 60


def forward_transfers(t: Trials) -> DataFrame:
    """Transfers whose source starts before their target, so that no chain of them closes."""
    start = t.treatment.select("id", "start_day")
    return (
        t.transfer.join(start.toDF("source_id", "_source_day"), "source_id")
        .join(start.toDF("target_id", "_target_day"), "target_id")
        .where("_source_day < _target_day")
        .select(*t.transfer.columns)
    )


def lot_germination(t: Trials) -> DataFrame:
    """Expected germination of every lot in each test: test_id, inventory_id, stocked, germinated, rate.

    The seeds that a treatment receives mix evenly. Germinated seeds are traced back against the
    transfers, a treatment's being split over all it received; what arrives at a lot is the lot's.
    So one number per treatment travels, however many lots have mixed in it. Seeds of a treatment
    that received none have no known lot: their ``inventory_id`` is NULL.
    """
    spark = t.treatment.sparkSession
    tests = t.treatment.select(F.col("id").alias("treatment_id"), "test_id")
    moved = forward_transfers(t).where("seed_number > 0").select("source_id", "target_id", F.col("seed_number").cast("long").alias("seeds"))
    stocked = t.inventory.select("inventory_id", "treatment_id", F.col("seed_number").cast("long").alias("seeds"))
    received = (
        stocked.select("treatment_id", "seeds")
        .unionByName(moved.select(F.col("target_id").alias("treatment_id"), "seeds"))
        .groupBy("treatment_id").agg(F.sum("seeds").alias("received"))
        .where("received > 0")
    )
    shares = moved.join(received.withColumnRenamed("treatment_id", "target_id"), "target_id").select(
        "source_id", "target_id", (F.col("seeds") / F.col("received")).alias("share")
    )

    def trace_back(frontier: DataFrame, _seen: DataFrame, _n: int) -> DataFrame:
        return (
            frontier.join(shares, frontier.treatment_id == shares.target_id)
            .groupBy(F.col("source_id").alias("treatment_id"))
            .agg(F.sum(F.col("germinated") * F.col("share")).alias("germinated"))
        )

    counted = t.counts.groupBy("treatment_id").agg(F.sum("germinated").cast("double").alias("germinated")).where("germinated > 0")
    traced = rounds(spark, counted, trace_back, "lot-germination").groupBy("treatment_id").agg(F.sum("germinated").alias("germinated"))
    sources = traced.join(received, "treatment_id", "left")
    lots = (
        stocked.join(tests, "treatment_id")
        .join(sources, "treatment_id", "left")
        .groupBy("test_id", "inventory_id")
        .agg(
            F.sum("seeds").alias("stocked"),
            F.coalesce(F.sum(F.col("seeds") * F.col("germinated") / F.col("received")), F.lit(0.0)).alias("germinated"),
        )
    )
    unknown = (
        sources.where("received is null").join(tests, "treatment_id").groupBy("test_id")
        .agg(F.lit(None).cast("long").alias("inventory_id"), F.lit(0).cast("long").alias("stocked"), F.sum("germinated").alias("germinated"))
    )
    return lots.unionByName(unknown).withColumn("rate", F.try_divide("germinated", "stocked"))


def viability_tests(t: Trials) -> DataFrame:
    """What each counted trial found about its lots: test_id, inventory_id, tested_date, seeds_tested, percent_viable.

    Trials whose books cannot be right are left out whole: those that gave away more seeds than
    they had, or moved seeds to a treatment that did not start later.
    """
    backward = t.transfer.join(forward_transfers(t), ["source_id", "target_id"], "left_anti").select("test_id")
    last_count = (
        t.counts.groupBy("treatment_id").agg(F.max("count_day").alias("day"))
        .join(t.treatment.select(F.col("id").alias("treatment_id"), "test_id"), "treatment_id")
        .groupBy("test_id").agg(F.max("day").alias("day"))
    )
    started = t.test.select(F.col("id").alias("test_id"), "start_date")
    return (
        lot_germination(t).where("inventory_id is not null and stocked > 0")
        .join(audits.overdrawn_tests(t).unionByName(backward), "test_id", "left_anti")
        .join(last_count, "test_id").join(started, "test_id")
        .select(
            "test_id", "inventory_id", F.date_add("start_date", F.col("day")).cast("timestamp_ntz").alias("tested_date"),
            F.col("stocked").alias("seeds_tested"), (100 * F.col("rate")).alias("percent_viable"),
        )
    )


def germination_effects(t: Trials) -> DataFrame:
    """How each growing condition changes the odds of germinating: factor, level, treatments, odds_ratio.

    A logistic model of single seeds with a baseline and one effect per test, moisture, substrate,
    light and measure, each effect shrunk by half its square. Moisture, substrate and light have one
    row per name in use; measures one row, for ten more hours or degrees. Treatments without a
    possible rate (no seeds, or more germinated than there were) are left out; without any other
    there are no rows.

    Newton's method, one pass over the treatments per step. A test's own effect is settled where its
    treatments are, so the driver holds the effects of conditions only, however many tests there are.
    """
    spark = t.treatment.sparkSession
    usable = ledger.viability(t).where("total > 0 and germinated between 0 and total").select("id", "total", "germinated")
    rows = usable.join(t.treatment, "id").withColumn("night_temp", F.coalesce("night_temp", "day_temp"))
    # Treatments of a test under equal conditions count together.
    alike, _ = trial_buckets(
        rows.groupBy("test_id", *CONDITIONS, *MEASURES).agg(
            F.count(F.lit(1)).alias("treatments"), F.sum("total").alias("total"), F.sum("germinated").alias("germinated")
        ),
        "test_id",
    )
    used = reduce(DataFrame.unionByName, [
        alike.groupBy(F.lit(c).alias("factor"), F.col(c).alias("level")).agg(F.sum("treatments").alias("treatments")) for c in CONDITIONS
    ]).collect()
    schema = "factor string, level string, treatments long, odds_ratio double"
    if not used:
        return spark.createDataFrame([], schema)
    every = sum(r.treatments for r in used if r.factor == CONDITIONS[0])
    names = [(r.factor, r.level, r.treatments) for r in used] + [(c, None, every) for c in MEASURES]

    def slopes(effects: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss at these effects (baseline first), its gradient and its second derivatives."""
        parts = alike.groupBy("_bucket").applyInPandas(_slopes_of_tests(names, effects), "position int, value double")
        size = len(effects)
        sums = np.zeros(1 + size + size * size)
        for r in parts.groupBy("position").agg(F.sum("value").alias("value")).collect():
            sums[r.position] = r.value
        shrunk = np.array([0.0, *effects[1:]])
        penalty = np.diag([0.0, *np.ones(size - 1)])
        return sums[0] + shrunk @ shrunk / 2, sums[1 : size + 1] + shrunk, sums[size + 1 :].reshape(size, size) + penalty

    effects = np.zeros(1 + len(names))
    loss, gradient, curvature = slopes(effects)
    for _ in range(MAX_STEPS):
        step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
        if gradient @ step < 1e-9:
            effects = effects - step
            break
        found = slopes(effects - step)
        while found[0] > loss + 1e-9 * abs(loss) and np.abs(step).max() > 1e-9:
            step = step / 2
            found = slopes(effects - step)
        effects, (loss, gradient, curvature) = effects - step, found
    return spark.createDataFrame([(*name, float(np.exp(e))) for name, e in zip(names, effects[1:], strict=True)], schema)


def _slopes_of_tests(names: list[tuple], effects: np.ndarray):
    """The function that takes one bucket of whole tests, built here so it is shipped to workers by value."""

    def slopes_of_tests(tests: pd.DataFrame) -> pd.DataFrame:
        """What these tests add to the loss and its derivatives, each test's own effect at its best."""
        columns = [tests[c] / MEASURE_UNIT if level is None else tests[c] == level for c, level, _ in names]
        x = np.column_stack([np.ones(len(tests)), *columns]).astype(float)
        seeds, germinated = tests["total"].to_numpy(float), tests["germinated"].to_numpy(float)
        test = pd.factorize(tests["test_id"])[0]
        shared, own = x @ effects, np.zeros(test.max() + 1)
        # Each test's loss is convex with a slope between own - germinated and own + seeds: halve, then it is found.
        low, high = -np.bincount(test, seeds), np.bincount(test, seeds)
        for _ in range(200):
            chance = 1 / (1 + np.exp(-np.clip(shared + own[test], -700, 700)))
            slope = own + np.bincount(test, seeds * chance - germinated)
            bend = 1 + np.bincount(test, seeds * chance * (1 - chance))
            low, high = np.where(slope < 0, own, low), np.where(slope > 0, own, high)
            better = own - slope / bend
            better = np.where((better < low) | (better > high), (low + high) / 2, better)
            done = np.abs(better - own).max() < 1e-13
            own = better
            if done:
                break
        odds = shared + own[test]
        chance = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
        weight = seeds * chance * (1 - chance)
        loss = (seeds * np.logaddexp(0, odds) - germinated * odds).sum() + own @ own / 2
        together = np.zeros((len(own), x.shape[1]))
        np.add.at(together, test, x * weight[:, None])
        curvature = (x * weight[:, None]).T @ x - (together / (1 + np.bincount(test, weight))[:, None]).T @ together
        values = np.concatenate([[loss], x.T @ (seeds * chance - germinated), curvature.ravel()])
        return pd.DataFrame({"position": np.arange(len(values)), "value": values})

    return slopes_of_tests
