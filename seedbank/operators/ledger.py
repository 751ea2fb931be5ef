"""The seed ledger and every balance derived from it.

Seeds enter a treatment from stored lots (``stocked``) and from other
treatments (``moved_in``), leave it for later treatments (``moved_out``) and
germinate (``germinated``). Each of those is one dated booking:

============  ============  =====================================================
kind          booked to     effective day
============  ============  =====================================================
stocked       its treatment the treatment's start_day
moved_in      the target    the target's start_day
moved_out     the source    the later of the source's and the target's start_day
germinated    its treatment the later of the treatment's start_day and count_day
============  ============  =====================================================

The status on day *d* sums the bookings dated on or before *d* and keeps the
treatments that have at least one stocked, moved_in or moved_out booking by then.

Balances never join two fact tables to each other. Facts are summed per
treatment first (a partial, map-side aggregate), and only the per-treatment sums
meet the treatment table, so joins stay one-to-one whatever the volume of counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedbank.trials import Trials

STOCKED = "stocked"
MOVED_IN = "moved_in"
MOVED_OUT = "moved_out"
GERMINATED = "germinated"
FLOW_KINDS = (STOCKED, MOVED_IN, MOVED_OUT)


def _starts(t: Trials) -> DataFrame:
    # A few numbers per treatment look small in their files and are not in memory, so joins
    # sort both sides instead of gathering all treatments in the driver for a broadcast.
    return t.treatment.select("id", "test_id", "start_day").hint("merge")


def ledger(t: Trials) -> DataFrame:
    """One row per booking: test_id, id, effective_day, kind, amount."""
    starts = _starts(t)
    stocked = t.inventory.join(starts, t.inventory.treatment_id == starts.id).select(
        "test_id", "id", F.col("start_day").alias("effective_day"), F.lit(STOCKED).alias("kind"),
        F.col("seed_number").cast("bigint").alias("amount"),
    )
    src = starts.select(F.col("id").alias("source_id"), F.col("start_day").alias("source_start"))
    tgt = starts.select(F.col("id").alias("target_id"), F.col("start_day").alias("target_start"))
    edges = t.transfer.join(src, "source_id").join(tgt, "target_id")
    moved_in = edges.select(
        "test_id", F.col("target_id").alias("id"), F.col("target_start").alias("effective_day"),
        F.lit(MOVED_IN).alias("kind"), F.col("seed_number").cast("bigint").alias("amount"),
    )
    moved_out = edges.select(
        "test_id", F.col("source_id").alias("id"),
        F.greatest("source_start", "target_start").alias("effective_day"),
        F.lit(MOVED_OUT).alias("kind"), F.col("seed_number").cast("bigint").alias("amount"),
    )
    germinated = t.counts.join(starts, t.counts.treatment_id == starts.id).select(
        "test_id", "id", F.greatest("start_day", "count_day").alias("effective_day"),
        F.lit(GERMINATED).alias("kind"), F.col("germinated").cast("bigint").alias("amount"),
    )
    return reduce(DataFrame.unionByName, [stocked, moved_in, moved_out, germinated])


def subtotals(t: Trials, day: int | None = None) -> DataFrame:
    """One row per treatment with bookings: test_id, id, the sum of each kind (NULL without any) and flow_bookings.

    With ``day``, only bookings effective on or before that day are summed.
    Treatments and all bookings are rows of one aggregate, so a task holds a single table of sums.
    """
    starts = t.treatment.select("id", "test_id", "start_day")
    counts, edges = t.counts, t.transfer
    if day is not None:
        starts = starts.where(F.col("start_day") <= day)
        counts = counts.where(F.col("count_day") <= day)
        # An edge is effective for the target once the target starts, and for
        # the source once both ends have started.
        ends = starts.hint("merge")
        src = ends.select(F.col("id").alias("source_id"), F.lit(True).alias("_src_started"))
        edges = edges.join(ends.select(F.col("id").alias("target_id")), "target_id", "left_semi").join(src, "source_id", "left")

    def rows(df: DataFrame, id_: str, kind: str | None, amount: str | None, own: str | None = None, edge: str | None = None) -> DataFrame:
        columns = {"own_test": own, "edge_test": edge, "amount": amount}
        return df.select(
            F.col(id_).alias("id"), F.lit(kind).cast("string").alias("kind"),
            *((F.col(c) if c else F.lit(None)).cast("bigint").alias(name) for name, c in columns.items()),
        )

    parts = [
        rows(starts, "id", None, None, own="test_id"),
        rows(t.inventory, "treatment_id", STOCKED, "seed_number"),
        rows(edges, "target_id", MOVED_IN, "seed_number", edge="test_id"),
        rows(edges if day is None else edges.where("_src_started"), "source_id", MOVED_OUT, "seed_number", edge="test_id"),
        rows(counts, "treatment_id", GERMINATED, "germinated"),
    ]
    booked = {kind: F.count(F.when(F.col("kind") == kind, 1)) for kind in (STOCKED, GERMINATED)}
    moved = F.count(F.when(F.col("kind").isin(MOVED_IN, MOVED_OUT), 1))
    summed = reduce(DataFrame.unionByName, parts).groupBy("id").agg(
        F.max("own_test").alias("_own"), F.max("edge_test").alias("_edge"), moved.alias("_moved"),
        *(count.alias(f"_{kind}") for kind, count in booked.items()),
        *(F.sum(F.when(F.col("kind") == kind, F.col("amount"))).alias(kind) for kind in (*FLOW_KINDS, GERMINATED)),
    )
    # Lots and counts of treatments that are missing or have not started are left out.
    there = F.col("_own").isNotNull()
    return summed.where((F.col("_moved") > 0) | (there & (F.col(f"_{STOCKED}") + F.col(f"_{GERMINATED}") > 0))).select(
        F.coalesce("_own", "_edge").alias("test_id"), "id", MOVED_IN, F.when(there, F.col(STOCKED)).alias(STOCKED), MOVED_OUT,
        F.when(there, F.col(GERMINATED)).alias(GERMINATED), (there & (F.col(f"_{GERMINATED}") > 0)).alias("counted"),
        (F.col("_moved") + F.when(there, F.col(f"_{STOCKED}")).otherwise(0)).alias("flow_bookings"),
    )


def _total() -> Column:
    moved_in, stocked, moved_out = (F.coalesce(kind, F.lit(0)) for kind in (MOVED_IN, STOCKED, MOVED_OUT))
    return moved_in + stocked - moved_out


def seed_flows(t: Trials, day: int | None = None) -> DataFrame:
    """test_id, id, moved_in, stocked, moved_out, total for treatments with a flow booking."""
    return subtotals(t, day).where("flow_bookings > 0").select(
        "test_id", "id", *(F.coalesce(kind, F.lit(0)).alias(kind) for kind in (MOVED_IN, STOCKED, MOVED_OUT)), _total().alias("total")
    )


def germination_totals(t: Trials, day: int | None = None) -> DataFrame:
    """test_id, id, germinated for treatments with at least one count."""
    return subtotals(t, day).where("counted").select("test_id", "id", GERMINATED)


def seed_status(
    t: Trials, day: int | None = None, test_id: int | None = None, with_bookings: bool = False
) -> DataFrame:
    """Balance per treatment: test_id, id, total, germinated, available.

    ``germinated`` is NULL for a treatment without counts; ``available`` may be negative.
    With ``day``, the balance as of that day (inclusive). With ``with_bookings``,
    a ``flow_bookings`` column counts the stocked and transfer bookings.
    """
    status = subtotals(t.for_test(test_id), day).where("flow_bookings > 0").select(
        "test_id", "id", _total().alias("total"), GERMINATED,
        (_total() - F.coalesce(GERMINATED, F.lit(0))).alias("available"), "flow_bookings",
    )
    return status if with_bookings else status.drop("flow_bookings")


def seed_status_timeline(t: Trials) -> DataFrame:
    """The status of each treatment on every day its balance can change.

    Bookings are first summed per treatment and day (so a window never holds
    more rows than the treatment has distinct booking days), then running sums
    over each treatment's days give the balance; ``next_day`` is the next such day.
    """
    per_day = ledger(t).groupBy("test_id", "id", "effective_day").agg(
        F.sum(F.when(F.col("kind").isin(STOCKED, MOVED_IN), F.col("amount"))
              .when(F.col("kind") == MOVED_OUT, -F.col("amount"))).alias("flow"),
        F.count(F.when(F.col("kind").isin(*FLOW_KINDS), 1)).alias("flow_rows"),
        F.sum(F.when(F.col("kind") == GERMINATED, F.col("amount"))).alias("germ"),
        F.count(F.when(F.col("kind") == GERMINATED, 1)).alias("germ_rows"),
    )
    running = Window.partitionBy("test_id", "id").orderBy("effective_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    status = per_day.select(
        "test_id", "id", F.col("effective_day").alias("day"),
        F.coalesce(F.sum("flow").over(running), F.lit(0)).alias("total"),
        F.sum("flow_rows").over(running).alias("_flow_rows"),
        F.sum("germ").over(running).alias("_germ"),
        F.sum("germ_rows").over(running).alias("_germ_rows"),
    ).where(F.col("_flow_rows") > 0)
    following = Window.partitionBy("test_id", "id").orderBy("day")
    return status.select(
        "test_id", "id", "day",
        F.lead("day").over(following).alias("next_day"),
        "total",
        F.when(F.col("_germ_rows") > 0, F.coalesce("_germ", F.lit(0))).alias("germinated"),
    ).withColumn("available", F.col("total") - F.coalesce("germinated", F.lit(0)))


def viability(t: Trials) -> DataFrame:
    """Germination rate of every counted treatment: germinated / net total (NULL for a zero total)."""
    return (
        seed_status(t)
        .where(F.col("germinated").isNotNull())
        .select(
            "test_id", "id", "total", "germinated",
            F.try_divide(F.col("germinated").cast("double"), F.col("total").cast("double")).alias("viable"),
        )
    )


def seed_status_compat(t: Trials) -> DataFrame:
    """Final status with compatible arithmetic, for comparison with earlier reports.

    Subtotals exist only for kinds a treatment has; when both the moved_in and
    the stocked subtotal exist and are equal they count once (subtotals are
    combined as a set, not a multiset). Values are 32-bit integers.
    """
    merged = F.col(MOVED_IN) == F.col(STOCKED)
    total = F.when(merged, F.col(STOCKED) - F.coalesce(MOVED_OUT, F.lit(0))).otherwise(_total())
    return subtotals(t).where("flow_bookings > 0").select(
        "test_id", "id", total.cast("int").alias("total"), F.col(GERMINATED).cast("int").alias("germinated")
    ).withColumn("available", (F.col("total") - F.coalesce("germinated", F.lit(0))).cast("int"))


def viability_compat(t: Trials) -> DataFrame:
    """Viability from the compat status as a 32-bit float.

    The division is unguarded: a counted treatment with a zero total fails the
    whole job with a division-by-zero error instead of giving a NULL rate.
    """
    zero = F.raise_error(F.lit("[DIVIDE_BY_ZERO] Division by zero: a counted treatment has a total of 0"))
    counted = F.col("germinated").isNotNull()
    # The check decides which rows there are, so that it also runs when no column is read.
    return (
        seed_status_compat(t)
        .where(F.when(counted & (F.col("total") == 0), zero.cast("boolean")).otherwise(counted))
        .select(
            "test_id", "id", "total", "germinated",
            (F.col("germinated").cast("float") / F.col("total").cast("float")).cast("float").alias("viable"),
        )
    )
