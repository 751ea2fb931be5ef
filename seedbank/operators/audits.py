"""Integrity audits over whole trial tables.

Each audit returns every offending row as ``(rule, table_name, row_key, detail)``
so that audits can be unioned into one report. ``row_key`` is the row's key
columns as decimal or text joined by ``|``, with ``null`` for a NULL part.

Row-level audits (V1, V5, V6, V7) are one scan each. Key and reference audits
(V2, V3, V4, V8, V9) are aggregations and semi/anti joins on the key columns.
Balance audits (V10, V11, V12) reuse the seed ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedbank.operators import ledger
from seedbank.plans.snapshot import is_blank, photoperiod_ok
from seedbank.trials import (
    COUNT,
    DESCRIBED,
    INVENTORY,
    KEYS,
    NON_NEGATIVE,
    REQUIRED,
    TRANSFER,
    TREATMENT,
    TRIAL_TABLES,
    VOCABULARIES,
    VOCABULARY_REFERENCES,
    Trials,
)

REPORT_COLUMNS = ("rule", "table_name", "row_key", "detail")


def row_key(columns) -> Column:
    """Key columns as text joined by '|', with 'null' for a NULL part."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns])


def _report(df: DataFrame, rule: str, table: str, key: Column, detail: Column) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), key.alias("row_key"), detail.alias("detail")
    )


def audit_not_null(df: DataFrame, table: str, required, key) -> DataFrame:
    """V1 for one table with a declared rule set: every NULL in a required column.

    One scan: each row yields an array of its NULL column names, exploded.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return (
        df.select(row_key(key).alias("row_key"), F.explode(missing).alias("detail"))
        .select(F.lit("V1").alias("rule"), F.lit(table).alias("table_name"), "row_key", "detail")
        .distinct()
    )


def audit_not_null_all(t: Trials) -> DataFrame:
    return _union([audit_not_null(t.table(n), n, REQUIRED[n], KEYS[n]) for n in TRIAL_TABLES])


def audit_unique_keys(t: Trials) -> DataFrame:
    """V2: key values held by two or more rows (identical copies included)."""
    parts = []
    for name in TRIAL_TABLES:
        key = KEYS[name]
        held = (
            t.table(name)
            .where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1")
        )
        parts.append(_report(held, "V2", name, row_key(key), F.col("n").cast("string")))
    return _union(parts)


def audit_foreign_keys(t: Trials) -> DataFrame:
    """V3: references to tests, vocabulary names or treatments that do not exist."""
    parts = []
    tests = t.test.select(F.col("id").alias("test_id")).distinct()
    tr = t.treatment
    parts.append(_report(tr.where(F.col("test_id").isNotNull()).join(tests, "test_id", "left_anti"),
                         "V3", TREATMENT, row_key(KEYS[TREATMENT]), F.lit("test_id")))
    for column, vocabulary in VOCABULARY_REFERENCES:
        names = t.table(vocabulary).select(F.col("name").alias(column)).distinct()
        parts.append(_report(tr.where(F.col(column).isNotNull()).join(names, column, "left_anti"),
                             "V3", TREATMENT, row_key(KEYS[TREATMENT]), F.lit(column)))
    ids = tr.select(F.col("id").alias("treatment_id")).distinct()
    for name in (INVENTORY, COUNT):
        df = t.table(name)
        parts.append(_report(df.where(F.col("treatment_id").isNotNull()).join(ids, "treatment_id", "left_anti"),
                             "V3", name, row_key(KEYS[name]), F.lit("treatment_id")))
    return _union(parts).distinct()


def audit_same_test(t: Trials) -> DataFrame:
    """V4: transfers whose source or target is not a treatment of the transfer's test."""
    members = t.treatment.select("id", "test_id").where(F.col("id").isNotNull() & F.col("test_id").isNotNull()).distinct()
    edges = t.transfer.where(
        F.col("test_id").isNotNull() & F.col("source_id").isNotNull() & F.col("target_id").isNotNull()
    )
    parts = []
    for end in ("source_id", "target_id"):
        m = members.select(F.col("id").alias(end), "test_id")
        parts.append(_report(edges.join(m, [end, "test_id"], "left_anti"), "V4", TRANSFER,
                             row_key(KEYS[TRANSFER]), F.lit(end)))
    return _union(parts).distinct()


def audit_blank_text(t: Trials) -> DataFrame:
    """V5: descriptions that are empty or spaces only; NULL, tabs and other white space pass."""
    parts = [
        _report(t.table(n).where(is_blank(F.col("description"))), "V5", n, row_key(KEYS[n]), F.lit("description"))
        for n in DESCRIBED
    ]
    return _union(parts).distinct()


def audit_non_negative(t: Trials) -> DataFrame:
    """V6: negative start days, seed numbers and germination counts; NULL passes."""
    parts = [
        _report(t.table(n).where(F.col(c) < 0), "V6", n, row_key(KEYS[n]), F.lit(c))
        for n, columns in NON_NEGATIVE.items()
        for c in columns
    ]
    return _union(parts).distinct()


def audit_photoperiod(t: Trials) -> DataFrame:
    """V7: treatments whose light hours and night temperature disagree (NULL day_length passes)."""
    bad = t.treatment.where(~F.coalesce(photoperiod_ok(F.col("day_length"), F.col("night_temp")), F.lit(True)))
    detail = F.concat(
        F.lit("day_length="), F.col("day_length").cast("string"),
        F.lit(" night_temp="), F.coalesce(F.col("night_temp").cast("string"), F.lit("null")),
    )
    return (
        _report(bad, "V7", TREATMENT, row_key(["id"]), detail)
        .groupBy("rule", "table_name", "row_key")
        .agg(F.min("detail").alias("detail"))
    )


def audit_control_transfers(t: Trials) -> DataFrame:
    """V8: transfers into or out of a control treatment.

    Both endpoints are checked with a semi join each, rather than one join on
    an OR condition, which Spark could only run as a nested loop.
    """
    controls = t.treatment.where(F.col("control")).select("id").distinct()
    parts = []
    for end in ("source_id", "target_id"):
        hit = t.transfer.join(controls.withColumnRenamed("id", end), end, "left_semi")
        parts.append(_report(hit, "V8", TRANSFER, row_key(KEYS[TRANSFER]), F.lit(end)))
    return _union(parts).distinct()


def audit_chronology(t: Trials) -> DataFrame:
    """V9: transfers whose source does not start strictly before the target."""
    starts = t.treatment.where(F.col("start_day").isNotNull()).select("id", "start_day").distinct()
    src = starts.select(F.col("id").alias("source_id"), F.col("start_day").alias("s"))
    tgt = starts.select(F.col("id").alias("target_id"), F.col("start_day").alias("t"))
    bad = (
        t.transfer.select("source_id", "target_id").distinct()
        .join(src, "source_id").join(tgt, "target_id")
        .where(F.col("s") >= F.col("t"))
        .groupBy("source_id", "target_id")
        .agg(F.max("s").alias("s"), F.min("t").alias("t"))
    )
    detail = F.concat(F.lit("source starts day "), F.col("s").cast("string"),
                      F.lit(", target day "), F.col("t").cast("string"))
    return _report(bad, "V9", TRANSFER, row_key(KEYS[TRANSFER]), detail)


def audit_overdraw(status: DataFrame) -> DataFrame:
    """V10: treatments whose final available seeds are negative (from a seed status)."""
    return _report(status.where(F.col("available") < 0), "V10", TREATMENT, row_key(["id"]),
                   F.col("available").cast("string"))


def negative_periods(timeline: DataFrame) -> DataFrame:
    """Rows of a status timeline with negative available: test_id, id, day, next_day, available."""
    return timeline.where(F.col("available") < 0).select("test_id", "id", "day", "next_day", "available")


def _overdrawn_blocks(timeline: DataFrame) -> DataFrame:
    """The days on which some treatment of a test is overdrawn, as blocks of 2 ** level days: test_id, level, block.

    A negative timeline row holds from its day until its next_day (open-ended when next_day is
    NULL). Any range of days is made of at most two blocks of each size, however long it is, and
    equal blocks of a test's treatments become one before the shuffle.
    """
    periods = negative_periods(timeline).select(
        "test_id", F.col("day").cast("long").alias("day"), F.coalesce(F.col("next_day"), F.lit(2**31)).cast("long").alias("end")
    )
    levels = periods.distinct().withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(31))))
    # The first whole block from ``day`` on and the first one that ``end`` cuts.
    cut = levels.withColumn("first", F.expr("-shiftright(-day, level)")).withColumn("last", F.expr("shiftright(end, level)"))
    ends = F.array(F.when(F.col("first") % 2 != 0, F.col("first")), F.when(F.col("last") % 2 != 0, F.col("last") - 1))
    blocks = cut.where("first < last").select("test_id", "level", F.explode(ends).alias("block"))
    return blocks.where("block is not null").distinct()


def counts_on_overdrawn_days(counts: DataFrame, treatment: DataFrame, timeline: DataFrame) -> DataFrame:
    """Counts whose count_day falls in a range when some treatment of the same test is overdrawn.

    Ranges and days meet in blocks of days, by equal keys alone, so that the days of one large test
    spread over many tasks. Treatments, blocks and days grow with the trials, so none is broadcast.
    """
    tests = treatment.select(F.col("id").alias("treatment_id"), "test_id").hint("merge")
    dated = counts.join(tests, "treatment_id")
    days = dated.select("test_id", "count_day").distinct().withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(31))))
    days = days.withColumn("block", F.expr("shiftright(cast(count_day as bigint), level)"))
    overdrawn = days.join(_overdrawn_blocks(timeline).hint("merge"), ["test_id", "level", "block"], "left_semi").select("test_id", "count_day")
    return dated.join(overdrawn.hint("merge"), ["test_id", "count_day"], "left_semi")


def audit_overcount(t: Trials) -> DataFrame:
    """V11: counts recorded on a day when some treatment of the same test had negative available."""
    bad = counts_on_overdrawn_days(t.counts, t.treatment, ledger.seed_status_timeline(t))
    return _report(bad, "V11", COUNT, row_key(KEYS[COUNT]),
                   F.lit("a treatment of the test is overdrawn on this day")).distinct()


def overdrawn_tests(t: Trials) -> DataFrame:
    """Tests with a treatment whose final available is negative: test_id."""
    return ledger.seed_status(t).where(F.col("available") < 0).select("test_id").distinct()


def removal_effects(t: Trials, requests: DataFrame) -> DataFrame:
    """Per deletion request: whether removing its edges overdraws a treatment of its test.

    ``requests`` has (request_id, test_id, source_id, target_id); several rows
    with one request_id form one batch that is removed together. Removing an
    edge changes only its two ends, so the new balance of an end is its final
    available plus the seeds it no longer sends, minus those it no longer
    receives; an end left without any stocked or transfer booking drops out of
    the status. Another treatment of the test stays as it is, so the test fails
    if it has a negative treatment other than the changed ends. Nothing is
    recomputed per request and no request meets more than its own ends.

    Returns (request_id, test_id, overdrawn).
    """
    status = ledger.seed_status(t, with_bookings=True)
    edges = t.transfer.select("test_id", "source_id", "target_id", F.col("seed_number").cast("bigint").alias("seeds"))
    req = requests.select("request_id", "test_id", "source_id", "target_id")
    present = req.join(edges, ["test_id", "source_id", "target_id"]).dropDuplicates(
        ["request_id", "source_id", "target_id"]
    )
    changes = present.select("request_id", "test_id", F.col("source_id").alias("id"), F.col("seeds").alias("d")).unionByName(
        present.select("request_id", "test_id", F.col("target_id").alias("id"), (-F.col("seeds")).alias("d"))
    ).groupBy("request_id", "test_id", "id").agg(F.sum("d").alias("d"), F.count(F.lit(1)).alias("lost"))
    ends = changes.join(status, ["test_id", "id"]).groupBy("request_id").agg(
        F.count(F.when(F.col("available") < 0, 1)).alias("negative_ends"),
        F.max(((F.col("flow_bookings") > F.col("lost")) & (F.col("available") + F.col("d") < 0)).cast("int")).alias(
            "end_after"
        ),
    )
    negatives = status.where(F.col("available") < 0).groupBy("test_id").agg(F.count(F.lit(1)).alias("negatives"))
    per_request = req.select("request_id", "test_id").distinct()
    judged = per_request.join(negatives, "test_id", "left").join(ends, "request_id", "left")
    overdrawn = (F.coalesce("negatives", F.lit(0)) - F.coalesce("negative_ends", F.lit(0)) > 0) | (
        F.coalesce("end_after", F.lit(0)) == 1
    )
    return judged.select("request_id", "test_id", overdrawn.alias("overdrawn"))


def audit_transfer_removal(t: Trials, requests: DataFrame) -> DataFrame:
    """V12: deletion requests that, each on its own, would overdraw a treatment of their test."""
    judged = removal_effects(t, requests).where("overdrawn")
    return _report(judged, "V12", "transfer_request", F.col("request_id").cast("string"),
                   F.lit("deleting this transfer leaves a treatment of the test overdrawn"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def trial_audit_report(raw: Trials, snapshot: Trials) -> DataFrame:
    """All audits V1-V11 in one report without repeated rows.

    V1-V9 read the tables as delivered; V10 and V11 read the clean snapshot.
    """
    return _union(
        [
            audit_not_null_all(raw),
            audit_unique_keys(raw),
            audit_foreign_keys(raw),
            audit_same_test(raw),
            audit_blank_text(raw),
            audit_non_negative(raw),
            audit_photoperiod(raw),
            audit_control_transfers(raw),
            audit_chronology(raw),
            audit_overdraw(ledger.seed_status(snapshot)),
            audit_overcount(snapshot),
        ]
    ).distinct()
