"""Validated bulk changes to the trial tables.

A change is judged as a batch per test, on the state after the whole batch,
like row triggers that see the finished statement: the batch of a test is
admitted whole or rejected whole, and the decision names the first rule that
failed, in the order the rules are listed for the change.

Every rule is a set-based query that yields the tests it fails; the first
failing rule per test is a ``min`` over the rule's position. Balance rules
compute the seed status once, for all tests, on the tables with every batch
applied; a batch only touches treatments of its own test, so the status of one
test never depends on another test's batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seedbank import storage
from seedbank.operators import audits, ledger
from seedbank.trials import Trials


def first_failures(batches: DataFrame, failures: list[tuple[str, DataFrame]]) -> DataFrame:
    """Decide each batch from the tests that fail each rule.

    ``batches`` has (test_id, requests); ``failures`` lists (rule, DataFrame of
    failing test_id) in rule order. Returns test_id, requests, admitted, first_rule.
    """
    fails = reduce(
        DataFrame.unionByName,
        [df.select("test_id").distinct().withColumn("pos", F.lit(i)).withColumn("rule", F.lit(rule))
         for i, (rule, df) in enumerate(failures)],
    ).groupBy("test_id").agg(F.min(F.struct("pos", "rule")).alias("first"))
    return batches.join(fails, batches.test_id.eqNullSafe(fails.test_id), "left").select(
        batches.test_id,
        F.col("requests").cast("bigint").alias("requests"),
        F.col("first").isNull().alias("admitted"),
        F.col("first.rule").alias("first_rule"),
    )


def _tests_with_negative_status(t: Trials) -> DataFrame:
    return ledger.seed_status(t).where(F.col("available") < 0).select("test_id").distinct()


def _member(treatment: DataFrame, end: str) -> DataFrame:
    return treatment.select(F.col("id").alias(end), "test_id")


def edge_rule_failures(t: Trials, edges: DataFrame) -> dict[str, DataFrame]:
    """Tests with a new or changed edge that breaks V4, V8 or V9.

    ``edges`` has (test_id, source_id, target_id). V4: an end is not a treatment
    of the edge's test. V8: an end is a control. V9: the source does not start
    strictly before the target.
    """
    members = t.treatment.select("id", "test_id")
    foreign = reduce(
        DataFrame.unionByName,
        [edges.join(_member(members, end), [end, "test_id"], "left_anti").select("test_id")
         for end in ("source_id", "target_id")],
    )
    controls = t.treatment.where(F.col("control")).select("id")
    touching = reduce(
        DataFrame.unionByName,
        [edges.join(controls.withColumnRenamed("id", end), end, "left_semi").select("test_id")
         for end in ("source_id", "target_id")],
    )
    starts = t.treatment.select("id", "start_day")
    backwards = (
        edges.join(starts.select(F.col("id").alias("source_id"), F.col("start_day").alias("s")), "source_id")
        .join(starts.select(F.col("id").alias("target_id"), F.col("start_day").alias("e")), "target_id")
        .where(F.col("s") >= F.col("e"))
        .select("test_id")
    )
    return {"V4": foreign, "V8": touching, "V9": backwards}


def guarded_transfer_insert(t: Trials, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert requested transfers as one batch per test.

    ``requests`` has test_id, source_id, target_id, seed_number (NULL means 0).
    Rules in order: V6, V2, V4, V8, V10, V9. Returns (decisions, new transfer table).
    """
    req = requests.select(
        "test_id", "source_id", "target_id", F.coalesce("seed_number", F.lit(0)).cast("int").alias("seed_number")
    )
    batches = req.groupBy("test_id").agg(F.count(F.lit(1)).alias("requests"))
    existing = t.transfer.select("source_id", "target_id")
    duplicate = req.join(existing, ["source_id", "target_id"], "left_semi").select("test_id").unionByName(
        req.groupBy("test_id", "source_id", "target_id").count().where("count > 1").select("test_id")
    )
    edge_rules = edge_rule_failures(t, req)
    after = t.with_tables(transfer=t.transfer.unionByName(req))
    decisions = first_failures(
        batches,
        [
            ("V6", req.where(F.col("seed_number") < 0)),
            ("V2", duplicate),
            ("V4", edge_rules["V4"]),
            ("V8", edge_rules["V8"]),
            ("V10", _tests_with_negative_status(after)),
            ("V9", edge_rules["V9"]),
        ],
    )
    decisions = storage.materialize(decisions, "decisions")
    admitted = decisions.where("admitted").select("test_id")
    new_transfer = t.transfer.unionByName(req.join(admitted, "test_id", "left_semi"))
    return decisions, new_transfer


def fold_updates(updates: DataFrame) -> DataFrame:
    """Collapse update requests per named edge, later requests applying to the result.

    For each (test_id, source_id, target_id) named, every field takes the value
    of the latest request (by requested_at, then request_id) that sets it.
    """
    order = F.struct("requested_at", "request_id")

    def latest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    return updates.groupBy("test_id", "source_id", "target_id").agg(
        latest("new_source_id").alias("new_source_id"),
        latest("new_target_id").alias("new_target_id"),
        latest("seed_number").alias("new_seeds"),
        F.min("seed_number").alias("min_seeds"),
        F.count(F.lit(1)).alias("n"),
    )


def guarded_transfer_update(t: Trials, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply transfer updates (new seeds or new endpoints) as one batch per test.

    Rules in order: missing, V6, V2, V4, V8, V9, V10. Returns (decisions, new transfer table).
    """
    batches = requests.groupBy("test_id").agg(F.count(F.lit(1)).alias("requests"))
    folded = fold_updates(requests)
    old = t.transfer.select("test_id", "source_id", "target_id", F.col("seed_number").alias("old_seeds"))
    matched = folded.join(old, ["test_id", "source_id", "target_id"], "left")
    missing = matched.where(F.col("old_seeds").isNull()).select("test_id")
    changed = matched.where(F.col("old_seeds").isNotNull()).select(
        "test_id",
        F.col("source_id").alias("old_source_id"),
        F.col("target_id").alias("old_target_id"),
        F.coalesce("new_source_id", "source_id").alias("source_id"),
        F.coalesce("new_target_id", "target_id").alias("target_id"),
        F.coalesce("new_seeds", "old_seeds").cast("int").alias("seed_number"),
    )
    negative = folded.where(F.col("min_seeds") < 0).select("test_id")
    kept_edges = t.transfer.join(
        changed.select(F.col("old_source_id").alias("source_id"), F.col("old_target_id").alias("target_id")),
        ["source_id", "target_id"],
        "left_anti",
    )
    result = kept_edges.unionByName(changed.select("test_id", "source_id", "target_id", "seed_number"))
    clash = result.groupBy("source_id", "target_id").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("test_id").alias("tests")
    ).where("n > 1").select(F.explode("tests").alias("test_id"))
    edge_rules = edge_rule_failures(t, changed.select("test_id", "source_id", "target_id"))
    after = t.with_tables(transfer=result)
    decisions = first_failures(
        batches,
        [
            ("missing", missing),
            ("V6", negative),
            ("V2", clash),
            ("V4", edge_rules["V4"]),
            ("V8", edge_rules["V8"]),
            ("V9", edge_rules["V9"]),
            ("V10", _tests_with_negative_status(after)),
        ],
    )
    decisions = storage.materialize(decisions, "decisions")
    admitted = decisions.where("admitted").select("test_id")
    applied = changed.join(admitted, "test_id", "left_semi")
    new_transfer = t.transfer.join(
        applied.select(F.col("old_source_id").alias("source_id"), F.col("old_target_id").alias("target_id")),
        ["source_id", "target_id"],
        "left_anti",
    ).unionByName(applied.select("test_id", "source_id", "target_id", "seed_number"))
    return decisions, new_transfer


def guarded_transfer_delete(t: Trials, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete requested transfers as one batch per test. Rules in order: missing, V12."""
    req = requests.select("test_id", "source_id", "target_id")
    batches = req.groupBy("test_id").agg(F.count(F.lit(1)).alias("requests"))
    missing = req.join(t.transfer.select("test_id", "source_id", "target_id"),
                       ["test_id", "source_id", "target_id"], "left_anti").select("test_id")
    effects = audits.removal_effects(t, req.withColumn("request_id", F.col("test_id")))
    decisions = first_failures(
        batches, [("missing", missing), ("V12", effects.where("overdrawn").select("test_id"))]
    )
    decisions = storage.materialize(decisions, "decisions")
    removed = req.join(decisions.where("admitted").select("test_id"), "test_id", "left_semi")
    new_transfer = t.transfer.join(removed, ["test_id", "source_id", "target_id"], "left_anti")
    return decisions, new_transfer


def guarded_treatment_update(t: Trials, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Change treatments' control flag and start day as one batch per test.

    ``changes`` has (id, control, start_day) with the new values. Rules in order:
    V8 (a changed treatment is a control and an end of a transfer), V9 (a transfer
    touching a changed treatment no longer moves forward in time).
    Returns (decisions, new treatment table).
    """
    new = changes.select("id", F.col("control").alias("new_control"), F.col("start_day").alias("new_start"))
    changed = t.treatment.join(new, "id").select(
        "id", "test_id",
        F.coalesce("new_control", "control").alias("control"),
        F.coalesce("new_start", "start_day").alias("start_day"),
    )
    batches = changed.groupBy("test_id").agg(F.count(F.lit(1)).alias("requests"))
    ends = t.transfer.select(F.col("source_id").alias("id")).unionByName(
        t.transfer.select(F.col("target_id").alias("id"))
    )
    control_ends = changed.where(F.col("control")).join(ends, "id", "left_semi").select("test_id")
    starts = t.treatment.select("id", "start_day").join(
        changed.select("id", F.col("start_day").alias("changed_start")), "id", "left"
    ).select("id", F.coalesce("changed_start", "start_day").alias("start_day"))
    ids = changed.select("id")
    touching = t.transfer.join(ids.withColumnRenamed("id", "source_id"), "source_id", "left_semi").unionByName(
        t.transfer.join(ids.withColumnRenamed("id", "target_id"), "target_id", "left_semi")
    )
    backwards = (
        touching.join(starts.select(F.col("id").alias("source_id"), F.col("start_day").alias("s")), "source_id")
        .join(starts.select(F.col("id").alias("target_id"), F.col("start_day").alias("e")), "target_id")
        .where(F.col("s") >= F.col("e"))
        .select("test_id")
    )
    decisions = first_failures(batches, [("V8", control_ends), ("V9", backwards)])
    decisions = storage.materialize(decisions, "decisions")
    applied = changed.join(decisions.where("admitted").select("test_id"), "test_id", "left_semi").select(
        "id", F.col("control").alias("c2"), F.col("start_day").alias("s2")
    )
    new_treatment = t.treatment.join(applied, "id", "left").select(
        *[
            F.coalesce("c2", "control").alias("control") if c == "control"
            else F.coalesce("s2", "start_day").alias("start_day") if c == "start_day"
            else F.col(c)
            for c in t.treatment.columns
        ]
    )
    return decisions, new_treatment


def cascade_delete(t: Trials, treatment_ids: DataFrame) -> tuple[DataFrame, Trials]:
    """Delete treatments with their inventory, counts and transfers, per test.

    A test's deletion is refused when a remaining treatment of the test would end
    with negative available seeds. Returns (decisions, new trial tables), the
    decisions counting the rows each deletion removes, admitted or not.
    """
    doomed = t.treatment.join(treatment_ids.select("id"), "id", "left_semi").select("id", "test_id")
    by_test = doomed.groupBy("test_id").agg(F.count(F.lit(1)).alias("treatments"))
    as_tid = doomed.withColumnRenamed("id", "treatment_id")
    inv = t.inventory.join(as_tid, "treatment_id").groupBy("test_id").agg(F.count(F.lit(1)).alias("inventory_rows"))
    cnt = t.counts.join(as_tid, "treatment_id").groupBy("test_id").agg(F.count(F.lit(1)).alias("counts"))
    gone_edges = t.transfer.join(doomed.select(F.col("id").alias("source_id")), "source_id", "left_semi").unionByName(
        t.transfer.join(doomed.select(F.col("id").alias("target_id")), "target_id", "left_semi")
    ).distinct()
    trf = gone_edges.groupBy("test_id").agg(F.count(F.lit(1)).alias("transfers"))
    remaining = _without_treatments(t, doomed.select("id"))
    refused = _tests_with_negative_status(remaining).withColumn("_refused", F.lit(True))
    decisions = (
        by_test.join(inv, "test_id", "left").join(cnt, "test_id", "left").join(trf, "test_id", "left")
        .join(refused, "test_id", "left")
        .select(
            "test_id",
            F.col("treatments").cast("bigint").alias("treatments"),
            F.coalesce("inventory_rows", F.lit(0)).cast("bigint").alias("inventory_rows"),
            F.coalesce("counts", F.lit(0)).cast("bigint").alias("counts"),
            F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers"),
            F.col("_refused").isNull().alias("admitted"),
        )
    )
    decisions = storage.materialize(decisions, "decisions")
    applied = doomed.join(decisions.where("admitted").select("test_id"), "test_id", "left_semi").select("id")
    return decisions, _without_treatments(t, applied)


def _without_treatments(t: Trials, ids: DataFrame) -> Trials:
    tid = ids.withColumnRenamed("id", "treatment_id")
    return t.with_tables(
        treatment=t.treatment.join(ids, "id", "left_anti"),
        inventory=t.inventory.join(tid, "treatment_id", "left_anti"),
        counts=t.counts.join(tid, "treatment_id", "left_anti"),
        transfer=t.transfer.join(ids.withColumnRenamed("id", "source_id"), "source_id", "left_anti").join(
            ids.withColumnRenamed("id", "target_id"), "target_id", "left_anti"
        ),
    )


def delete_tests(t: Trials, test_ids: DataFrame) -> tuple[DataFrame, Trials]:
    """Delete whole tests: their treatments and all rows that hang on them."""
    treatments = t.treatment.join(test_ids.select(F.col("id").alias("test_id")), "test_id", "left_semi").select("id")
    decisions, after = cascade_delete(t, treatments)
    return decisions, after.with_tables(test=after.test.join(test_ids.select("id"), "id", "left_anti"))


VOCABULARY_COLUMN = {"moisture": "moisture", "substrate": "substrate", "light": "day_light"}


class ChangeRefused(ValueError):
    """A change that would break a rule and was not applied."""


def delete_vocabulary(t: Trials, vocabulary: str, names: DataFrame) -> Trials:
    """Delete vocabulary names; refuse when a treatment still uses one of them."""
    column = VOCABULARY_COLUMN[vocabulary]
    used = t.treatment.join(names.select(F.col("name").alias(column)), column, "left_semi")
    if not used.isEmpty():
        raise ChangeRefused(f"a {vocabulary} name to delete is still used by a treatment")
    return t.with_tables(**{vocabulary: t.table(f"germ_{vocabulary}").join(names.select("name"), "name", "left_anti")})


def cascade_rename(t: Trials, renames: dict[str, dict[str, str]]) -> Trials:
    """Rename vocabulary names in their tables and in every treatment that uses them.

    ``renames`` maps a vocabulary (moisture, substrate, light) to {old: new}.
    The whole change is refused if a new name already exists in its vocabulary, or if two old
    names would become one.
    """
    spark = t.treatment.sparkSession
    schema = T.StructType([T.StructField("old", T.StringType()), T.StructField("new", T.StringType())])
    tables = {}
    treatment = t.treatment
    for vocabulary, mapping in renames.items():
        if not mapping:
            continue
        if len(set(mapping.values())) < len(mapping):
            raise ChangeRefused(f"two {vocabulary} names would become one")
        pairs = spark.createDataFrame(list(mapping.items()), schema)
        table = t.table(f"germ_{vocabulary}")
        if not table.join(pairs.select(F.col("new").alias("name")), "name", "left_semi").isEmpty():
            raise ChangeRefused(f"a new {vocabulary} name already exists")
        tables[vocabulary] = table.join(pairs.withColumnRenamed("old", "name"), "name", "left").select(
            F.coalesce("new", "name").alias("name"), *[c for c in table.columns if c != "name"]
        )
        column = VOCABULARY_COLUMN[vocabulary]
        treatment = treatment.join(pairs.withColumnRenamed("old", column), column, "left").select(
            *[F.coalesce("new", column).alias(column) if c == column else F.col(c) for c in t.treatment.columns]
        )
    return t.with_tables(treatment=treatment, **tables)


def assign_identity(spark: SparkSession, base: int, new_rows: DataFrame, order_by: list[str],
                    id_column: str = "id") -> DataFrame:
    """Give ``new_rows`` ids base + 1, base + 2, ... in the order of ``order_by``.

    ``base`` is the larger of the largest id in use and the high-water mark of
    ids ever handed out, so deleted ids are never reused. Rows that carry their
    own ``id_column`` are refused.

    Ids are numbered without a single-partition window: rows are range
    partitioned on the order, numbered within their partition, and each
    partition is offset by the sizes of the partitions before it. The numbered
    partitions are written once, so a recomputed task cannot see other range
    bounds than the offsets were computed from.
    """
    if id_column in new_rows.columns:
        raise ChangeRefused(f"new rows may not carry their own {id_column}")
    path = storage.scratch_path(spark, "identity")
    parts = max(1, spark.sparkContext.defaultParallelism)
    numbered = (
        new_rows.repartitionByRange(parts, *order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)))
    )
    numbered.write.parquet(path)
    numbered = spark.read.parquet(path)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over these few rows is cheap.
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    return (
        numbered.join(offsets, "_part")
        .withColumn(id_column, F.lit(base).cast("bigint") + F.coalesce("_off", F.lit(0)) + F.col("_rn"))
        .drop("_part", "_rn", "_off")
    )


def feed_candidates(t: Trials, feed: DataFrame) -> DataFrame:
    """Feed rows as count candidates: one per feed_id, with their treatment's test (NULL if unknown)."""
    one = feed.dropDuplicates(["feed_id"])
    tests = t.treatment.select(F.col("id").alias("treatment_id"), "test_id")
    return one.join(tests, "treatment_id", "left")


def _valid_value() -> Column:
    return F.col("germinated").isNotNull() & (F.col("germinated") >= 0) & F.col("discarded").isNotNull()


def latest_counts(t: Trials, feed: DataFrame) -> DataFrame:
    """The latest valid feed submission per count key.

    Valid rows name a known treatment and carry a non-negative germinated and a
    discarded value. Per key the latest received_at wins (ties: larger feed_id).
    ``max_by`` is an aggregate that combines map-side, so a key sent very many
    times never gathers its rows in one place.
    """
    known = t.treatment.select(F.col("id").alias("treatment_id"))
    valid = feed.join(known, "treatment_id", "left_semi").where(_valid_value())
    return valid.groupBy("treatment_id", "count_day").agg(
        F.max_by(F.struct("germinated", "discarded"), F.struct("received_at", "feed_id")).alias("v")
    ).select("treatment_id", "count_day", F.col("v.germinated").cast("int").alias("germinated"),
             F.col("v.discarded").cast("int").alias("discarded"))


def count_feed_merge(t: Trials, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid feed submission per count key into the counts."""
    latest = latest_counts(t, feed)
    kept = t.counts.join(latest.select("treatment_id", "count_day"), ["treatment_id", "count_day"], "left_anti")
    return kept.unionByName(latest)


def guarded_count_insert(t: Trials, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert feed counts as one batch per test.

    Candidates are feed rows (one per feed_id) that are not identical to a
    stored count. A test's batch is admitted only if every candidate has valid
    values, no candidate key is already stored or held by a candidate with other
    values, and with all candidates added no count of the test falls on an
    overdrawn day and no treatment ends overdrawn. Unknown treatments form the
    NULL test, which is never admitted. Returns (decisions, new counts table).
    """
    values = ["treatment_id", "count_day", "germinated", "discarded"]
    cand = feed_candidates(t, feed.select("feed_id", *values))
    stored = t.counts
    same = (
        (cand.treatment_id == stored.treatment_id)
        & (cand.count_day == stored.count_day)
        & cand.germinated.eqNullSafe(stored.germinated)
        & cand.discarded.eqNullSafe(stored.discarded)
    )
    # Every rule reads the candidates, so they are found once.
    cand = storage.materialize(cand.join(stored, same, "left_anti").select("test_id", *values), "count-candidates")
    batches = cand.groupBy("test_id").agg(F.count(F.lit(1)).alias("requests"))
    invalid = cand.where(~F.coalesce(_valid_value(), F.lit(False))).select("test_id")
    held = cand.join(stored.select("treatment_id", "count_day"), ["treatment_id", "count_day"], "left_semi")
    distinct = storage.materialize(cand.distinct(), "distinct-counts")
    clash = distinct.groupBy("test_id", "treatment_id", "count_day").count().where("count > 1")
    unknown = cand.where(F.col("test_id").isNull()).select("test_id")
    added = distinct.where(F.col("test_id").isNotNull()).select(
        "treatment_id", "count_day", F.col("germinated").cast("int").alias("germinated"),
        F.col("discarded").cast("int").alias("discarded"),
    )
    after = t.with_tables(counts=stored.unionByName(added))
    timeline = ledger.seed_status_timeline(after)
    overcount = audits.counts_on_overdrawn_days(after.counts, after.treatment, timeline).select("test_id")
    decisions = first_failures(
        batches,
        [
            ("unknown_treatment", unknown),
            ("invalid_value", invalid),
            ("duplicate_key", held.select("test_id").unionByName(clash.select("test_id"))),
            ("overcount", overcount),
            ("overdraw", _tests_with_negative_status(after)),
        ],
    ).select("test_id", F.col("requests").alias("candidates"), "admitted")
    decisions = storage.materialize(decisions, "decisions")
    new_counts = stored.unionByName(
        added.join(
            cand.select("treatment_id", "test_id").distinct().join(decisions.where("admitted"), "test_id", "left_semi"),
            "treatment_id",
            "left_semi",
        )
    )
    return decisions, new_counts


def guarded_count_correction(t: Trials, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Correct stored counts and add new ones from the feed, as one batch per test.

    The latest valid submission of each count key replaces the stored count of that key, or is
    added where there is none. Rules in order, with the whole batch applied: V11 (a treatment of the test
    is overdrawn on the day of a count that the batch writes) and V10 (one ends overdrawn).

    Returns the decision per test, with how many keys it inserts, corrects and finds unchanged, and
    the counts with the admitted batches applied.
    """
    key = ["treatment_id", "count_day"]
    stored = t.counts.select(*key, F.struct("germinated", "discarded").alias("_old"))
    own = t.treatment.select(F.col("id").alias("treatment_id"), "test_id")
    same = F.col("_old") == F.struct("germinated", "discarded")
    latest = storage.materialize(
        latest_counts(t, feed).join(own, "treatment_id").join(stored, key, "left").select(
            "test_id", *t.counts.columns,
            F.when(F.col("_old").isNull(), "inserted").when(same, "unchanged").otherwise("corrected").alias("_change"),
        ),
        "latest-counts",
    )
    written = latest.where("_change <> 'unchanged'")

    def after(batches: DataFrame) -> DataFrame:
        return t.counts.join(batches.select(*key), key, "left_anti").unionByName(batches.select(*t.counts.columns))

    result = t.with_tables(counts=after(written))
    overcount = audits.counts_on_overdrawn_days(written.select(*key), t.treatment, ledger.seed_status_timeline(result))
    # A test whose counts all stay as they are has nothing that could be refused.
    changing = written.select("test_id").distinct()
    overdrawn = _tests_with_negative_status(result).join(changing, "test_id", "left_semi")
    kinds = ("inserted", "corrected", "unchanged")
    batches = latest.groupBy("test_id").agg(F.count("*").alias("requests"), *(F.count(F.when(F.col("_change") == k, 1)).alias(k) for k in kinds))
    decided = first_failures(batches, [("V11", overcount), ("V10", overdrawn)])
    decisions = storage.materialize(
        decided.join(batches.select("test_id", *kinds), "test_id").select("test_id", *kinds, "admitted", "first_rule"), "decisions"
    )
    return decisions, after(written.join(decisions.where("admitted").select("test_id"), "test_id", "left_semi"))


_APPLY_STATE_SCHEMA = (
    "batch_test long, source_id long, target_id long, test_id long, seed_number int, "
    "present boolean, changed boolean, seq_rule string"
)


def _request_replayer():
    """The replay function for buckets of whole tests, built here so it is shipped to workers by value."""

    def replay_bucket(bucket):
        """Apply each test's requests, in order, to the edges they can touch.

        ``bucket`` (pandas) holds, for several tests, request rows (``kind`` =
        'request') and the existing edges at every key a request names or moves
        an edge to (``kind`` = 'edge'). Returns, per test, the final state of
        those keys and the first sequential rule broken: 'missing' (an update or
        delete of an edge the test does not have), 'V2' (an insert or move onto a
        key that is taken) or 'V6' (negative seeds). The rows are sorted once and
        walked as plain tuples.
        """
        import pandas as pd

        def value(v):
            return None if v is None or pd.isna(v) else int(v)

        ordered = bucket.sort_values(["batch_test", "kind", "requested_at", "request_id"], kind="stable")
        columns = ["batch_test", "kind", "op", "test_id", "source_id", "target_id", "seed_number",
                   "new_source_id", "new_target_id"]
        out = []

        def finish(test, state, touched, changed, rule):
            for key in touched:
                owner, seeds = state.get(key, (test, None))
                if owner != test:
                    continue  # another trial's edge, which this batch may name but not change
                out.append((test, key[0], key[1], owner, seeds, key in state, key in changed, rule))

        current = None
        for (test, kind, op, owner, src, dst, seeds, new_src, new_dst) in ordered[columns].itertuples(
            index=False, name=None
        ):
            test = int(test)
            if test != current:
                if current is not None:
                    finish(current, state, touched, changed, rule)
                current, state, touched, changed, rule = test, {}, set(), set(), None
            key = (int(src), int(dst))
            if kind == "edge":
                state[key] = (int(owner), int(seeds))
                touched.add(key)
                continue
            if rule is not None:
                continue
            touched.add(key)
            seeds = value(seeds)
            if op == "insert":
                seeds = 0 if seeds is None else seeds
                if key in state:
                    rule = "V2"
                elif seeds < 0:
                    rule = "V6"
                else:
                    state[key] = (test, seeds)
                    changed.add(key)
            elif key not in state or state[key][0] != test:
                rule = "missing"
            elif op == "delete":
                del state[key]
                changed.discard(key)
            else:
                moved = (key[0] if value(new_src) is None else value(new_src),
                         key[1] if value(new_dst) is None else value(new_dst))
                new_seeds = state[key][1] if seeds is None else seeds
                touched.add(moved)
                if new_seeds < 0:
                    rule = "V6"
                elif moved != key and moved in state:
                    rule = "V2"
                else:
                    del state[key]
                    changed.discard(key)
                    state[moved] = (test, new_seeds)
                    changed.add(moved)
        if current is not None:
            finish(current, state, touched, changed, rule)
        return pd.DataFrame(
            out,
            columns=["batch_test", "source_id", "target_id", "test_id", "seed_number", "present", "changed",
                     "seq_rule"],
        ).astype({"batch_test": "int64", "source_id": "int64", "target_id": "int64", "test_id": "int64",
                  "seed_number": "Int32", "present": "bool", "changed": "bool"})

    return replay_bucket


def trial_buckets(df: DataFrame, key: str, rows_per_bucket: int = 20000, rows: int | None = None) -> tuple[DataFrame, int]:
    """Add a ``_bucket`` column grouping whole trials, for grouped-map functions.

    A grouped-map call has a fixed cost, so trials are not handled one call
    each: every call gets one bucket and loops over the trials in it. The number
    of buckets grows with the number of rows (one per ``rows_per_bucket``, at
    least the shuffle partition count), so a bucket stays bounded however large
    the data becomes; one trial is never split. The input is written once, so
    counting it does not compute it twice, unless the caller knows how many ``rows`` it has at most.
    """
    spark = df.sparkSession
    if rows is None:
        df = storage.materialize(df, "bucketed")
        rows = df.count()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // rows_per_bucket + 1)
    return df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))), buckets


def apply_transfer_requests(t: Trials, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply insert, update and delete requests test by test, in request order.

    Each test's requests are one batch. Requests of a test interact (an insert
    may be deleted again, an update may move an edge onto a key), so each batch
    is replayed in order by a pandas function over buckets of whole tests. It
    sees only the batches' requests and the existing edges at the keys they
    touch, never a whole table. The remaining rules (V8, V4, V9 on new or changed edges, and
    the final balance) are set-based.

    Returns (decisions, new transfer table).
    """
    req = requests.select(
        "request_id", "requested_at", "op", "test_id", "source_id", "target_id", "seed_number",
        "new_source_id", "new_target_id",
    ).where(F.col("op").isin("insert", "update", "delete"))
    batches = req.groupBy("test_id").agg(F.count(F.lit(1)).alias("requests"))
    keys = req.select(F.col("test_id").alias("batch_test"), "source_id", "target_id").unionByName(
        req.where(F.col("op") == "update").select(
            F.col("test_id").alias("batch_test"),
            F.coalesce("new_source_id", "source_id").alias("source_id"),
            F.coalesce("new_target_id", "target_id").alias("target_id"),
        )
    ).distinct()
    existing = keys.join(t.transfer, ["source_id", "target_id"]).select(
        "batch_test", F.lit("edge").alias("kind"), F.lit(None).cast("long").alias("request_id"),
        F.lit(None).cast("timestamp").alias("requested_at"), F.lit(None).cast("string").alias("op"),
        "test_id", "source_id", "target_id", "seed_number",
        F.lit(None).cast("long").alias("new_source_id"), F.lit(None).cast("long").alias("new_target_id"),
    )
    asked = req.select(
        F.col("test_id").alias("batch_test"), F.lit("request").alias("kind"), "request_id", "requested_at", "op",
        "test_id", "source_id", "target_id", F.col("seed_number").cast("int").alias("seed_number"),
        "new_source_id", "new_target_id",
    )
    replay_input, _ = trial_buckets(existing.unionByName(asked), "batch_test")
    state = replay_input.groupBy("_bucket").applyInPandas(_request_replayer(), _APPLY_STATE_SCHEMA)
    path = storage.scratch_path(t.transfer.sparkSession, "transfer-requests")
    state.write.parquet(path)
    state = t.transfer.sparkSession.read.parquet(path)
    seq = state.where(F.col("seq_rule").isNotNull()).select(F.col("batch_test").alias("test_id"), "seq_rule").distinct()
    changed = state.where("present AND changed").select("test_id", "source_id", "target_id")
    edge_rules = edge_rule_failures(t, changed)

    def after_batches(ok: DataFrame | None) -> DataFrame:
        s = state if ok is None else state.join(ok.withColumnRenamed("test_id", "batch_test"), "batch_test", "left_semi")
        untouched = t.transfer.join(s.select("source_id", "target_id"), ["source_id", "target_id"], "left_anti")
        return untouched.unionByName(
            s.where("present").select("test_id", "source_id", "target_id", "seed_number")
        )

    overdrawn = _tests_with_negative_status(t.with_tables(transfer=after_batches(None)))
    decisions = first_failures(
        batches,
        [
            ("sequence", seq),
            ("V8", edge_rules["V8"]),
            ("V4", edge_rules["V4"]),
            ("V9", edge_rules["V9"]),
            ("V10", overdrawn),
        ],
    )
    # Name the sequential rule that stopped a batch rather than the generic step.
    named = decisions.join(seq.withColumnRenamed("seq_rule", "_seq"), "test_id", "left").select(
        "test_id", "requests", "admitted",
        F.when(F.col("first_rule") == "sequence", F.col("_seq")).otherwise(F.col("first_rule")).alias("first_rule"),
    )
    named = storage.materialize(named, "decisions")
    new_transfer = after_batches(named.where("admitted").select("test_id"))
    return named, new_transfer


def inventory_change(t: Trials, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert and delete seed-lot rows as one batch per test, in request order.

    ``requests`` has op (insert or delete), test_id, inventory_id, treatment_id, seed_number,
    requested_at and request_id. Whether a row is there when a request comes is told by the
    request before it for the same row, else by the stored table, so batches need no replay.
    Returns the decision per test and the inventory with the admitted batches applied.
    """
    key = ["inventory_id", "treatment_id"]
    stored = t.inventory.select(*key, F.lit(True).alias("_stored")).distinct()
    order = Window.partitionBy("test_id", *key).orderBy("requested_at", "request_id")
    asked = storage.materialize(
        requests.join(stored, key, "left").select(
            *requests.columns,
            F.coalesce(F.lag("op").over(order) == "insert", F.coalesce("_stored", F.lit(False))).alias("_there"),
            F.lead("op").over(order).isNull().alias("_last"),
        ),
        "inventory-requests",
    )
    seeds = F.coalesce(F.col("seed_number"), F.lit(0))
    own = t.treatment.select("test_id", F.col("id").alias("treatment_id"))
    inserts = F.col("op") == "insert"
    # Only rows of the batch's own trial can change; a batch that names others fails V4.
    final = asked.where("_last").join(own, ["test_id", "treatment_id"], "left_semi")

    def after(changes: DataFrame) -> DataFrame:
        return t.inventory.join(changes.select(*key), key, "left_anti").unionByName(
            changes.where(inserts).select(*key, seeds.cast(t.inventory.schema["seed_number"].dataType).alias("seed_number"))
        )

    decisions = storage.materialize(
        first_failures(
            asked.groupBy("test_id").agg(F.count("*").alias("requests")),
            [
                ("V4", asked.join(own, ["test_id", "treatment_id"], "left_anti")),
                ("V6", asked.where(inserts & (seeds < 0))),
                ("V2", asked.where(inserts & F.col("_there"))),
                ("missing", asked.where(~inserts & ~F.col("_there"))),
                ("V10", _tests_with_negative_status(t.with_tables(inventory=after(final)))),
            ],
        ),
        "decisions",
    )
    admitted = decisions.where("admitted").select("test_id")
    return decisions, after(final.join(admitted, "test_id", "left_semi"))
