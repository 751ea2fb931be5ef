"""Replaying proposed changes to seed lots, transfers and counts in the order they were made.

Every change is judged alone on the state that the admitted ones before it left, so the changes
of one trial follow from each other; trials do not. Whole trials are dealt to tasks, each with
its treatments, lots, edges and summed counts, and replayed there on a table of seeds by
treatment and day.

Most count submissions need no replay. Stored counts settle all submissions of their key. For the
others, admitted counts only lower balances, so between two requests of the trial a submission
can be the first admitted of its key only if it counts fewer seeds than all before it.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.operators.balances import Balances
from seedbank.operators.changes import trial_buckets
from seedbank.streaming import count_feed
from seedbank.trials import Trials

INVENTORY_LOG, TRANSFER_LOG, COUNT_LOG = "inventory_request", "transfer_request", "count_feed"
_LOGS = (INVENTORY_LOG, TRANSFER_LOG, COUNT_LOG)  # also their order at equal times

# One row for each change to replay; what is there before has a ``log`` of -1 and comes first.
_STEPS = "test_id long, at long, log int, change_id long, op string, x long, y long, seeds long, new_x long, new_y long"
# A count has its discarded seeds in ``new_x``, and in ``new_y`` whether others of its key follow.
_RESULT = "test_id long, log int, change_id long, rule string, x long, y long, seeds long, at long, new_x long, new_y long"


class TrialState:
    """One trial's treatments, seed lots and transfers, and the balances that follow from them.

    ``lot``, ``transfer`` and ``count`` make one change and return None, or leave all as it was and return the
    first rule that the change breaks. ``counts`` has the treatment, day and seeds of each stored count.
    """

    def __init__(self, rows: list[tuple], counts: np.ndarray, days: list[int]) -> None:
        of_kind = {kind: [r[5:8] for r in rows if r[4] == kind] for kind in ("treatment", "control", "lot", "edge")}
        self.controls = {t for t, _, _ in of_kind["control"]}
        self.start = {t: day for kind in ("treatment", "control") for t, day, _ in of_kind[kind]}
        self.lots = {(lot, treatment): seeds for lot, treatment, seeds in of_kind["lot"]}
        self.edges = {(source, target): seeds for source, target, seeds in of_kind["edge"]}
        self.counted: dict[tuple[int, int], tuple[int, int]] = {}
        booked = [(treatment, self.start[treatment], seeds, 1) for (_, treatment), seeds in self.lots.items()]
        for (source, target), seeds in self.edges.items():
            booked.append((target, self.start[target], seeds, 1))
            booked.append((source, max(self.start[source], self.start[target]), -seeds, 1))
        booked = np.concatenate([np.array(booked, np.int64).reshape(-1, 4), np.insert(counts * (1, 1, -1), 3, 0, axis=1)])
        self.balances = Balances(list(self.start), np.concatenate([[*self.start.values(), *days], counts[:, 1]]), booked)

    def _set_lot(self, key: tuple[int, int], seeds: int | None) -> int | None:
        """Put so many seeds, or with None no row, at ``key``; returns what was there."""
        before = self.lots.pop(key, None)
        for amount, sign in ((before, -1), (seeds, 1)):
            if amount is not None:
                self.balances.book(key[1], self.start[key[1]], sign * amount, sign)
        if seeds is not None:
            self.lots[key] = seeds
        return before

    def _set_edge(self, key: tuple[int, int], seeds: int | None) -> int | None:
        before = self.edges.pop(key, None)
        source, target = (self.start[t] for t in key)
        for amount, sign in ((before, -1), (seeds, 1)):
            if amount is not None:
                self.balances.book(key[1], target, sign * amount, sign)
                self.balances.book(key[0], max(source, target), -sign * amount, sign)
        if seeds is not None:
            self.edges[key] = seeds
        return before

    def _overdrawn(self) -> bool:
        return bool(self.balances.overdrawn[-1])

    def lot(self, op: str, key: tuple[int, int], seeds: int | None) -> str | None:
        seeds = None if op == "delete" else seeds or 0
        if key[1] not in self.start:
            return "V4"
        if seeds is not None and seeds < 0:
            return "V6"
        if (seeds is None) != (key in self.lots):
            return "missing" if seeds is None else "V2"
        before = self._set_lot(key, seeds)
        if self._overdrawn():
            self._set_lot(key, before)
            return "V10"
        return None

    def transfer(self, op: str, key: tuple[int, int], seeds: int | None, moved: tuple[int, int]) -> str | None:
        there = self.edges.get(key)
        if op == "insert":
            moved, new = key, seeds or 0
        else:
            if there is None:
                return "missing"
            new = None if op == "delete" else there if seeds is None else seeds
        if new is not None:
            if new < 0:
                return "V6"
            if moved in self.edges and (op == "insert" or moved != key):
                return "V2"
            if not self.controls.isdisjoint(moved):
                return "V8"
            if not all(t in self.start for t in moved):
                return "V4"
            if self.start[moved[0]] >= self.start[moved[1]]:
                return "V9"
        if there is not None:
            self._set_edge(key, None)
        if new is not None:
            self._set_edge(moved, new)
        if self._overdrawn():
            if new is not None:
                self._set_edge(moved, None)
            if there is not None:
                self._set_edge(key, there)
            return "V10"
        return None

    def count(self, treatment: int, day: int, germinated: int, discarded: int) -> str | None:
        there = self.counted.get((treatment, day))
        if there is not None:
            return count_feed.IGNORED if there == (germinated, discarded) else "duplicate_key"
        if not self.balances.count(treatment, self.start[treatment], day, germinated):
            return "overcount"
        self.counted[treatment, day] = (germinated, discarded)
        return None


def _replay(table: pa.Table) -> pa.Table:
    """Replays all trials of a bucket: one row for each change, and one for each lot and edge it may have altered."""
    # Stored counts are most of what is there before, and are only summed: they stay in columns.
    stored = pc.and_(pc.less(table.column("log"), 0), pc.equal(table.column("op"), "count"))
    counted = count_feed.of_tests(table.filter(stored), "test_id", ["x", "y", "seeds"])
    table = table.filter(pc.invert(stored)).sort_by([(c, "ascending") for c in ("test_id", "at", "log", "change_id")])
    rows = count_feed.rows(table, [c.split()[0] for c in _STEPS.split(", ")])
    out: list[tuple] = []
    for test, own in groupby(rows, itemgetter(0)):
        own = list(own)
        changes = [r for r in own if r[2] >= 0]
        starts = {r[5]: r[6] for r in own if r[4] in ("treatment", "control")}
        days = [d for r in changes if r[2] == 2 for d in (r[6], max(r[6], starts[r[5]]))]
        trial = TrialState([r for r in own if r[2] < 0], counted(test), days)
        touched = set()
        for _, at, log, change_id, op, x, y, seeds, new_x, new_y in changes:
            if log == 2:
                rule = trial.count(x, y, seeds, new_x)
            elif log == 1:
                moved = (x if new_x is None else new_x, y if new_y is None else new_y)
                rule = trial.transfer(op, (x, y), seeds, moved)
                touched |= {(log, x, y), (log, *moved)} if rule is None else set()
            else:
                rule = trial.lot(op, (x, y), seeds)
                touched |= {(log, x, y)} if rule is None else set()
            out.append((test, log, change_id, rule, x, y, seeds, at, new_x, new_y))
        out += [(test, log, None, None, x, y, (trial.edges if log else trial.lots).get((x, y)), None, None, None) for log, x, y in sorted(touched)]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split() for f in _RESULT.split(", ")]
    columns = list(zip(*out, strict=True)) or [[]] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns, strict=True)})


def _step(df: DataFrame, **columns) -> DataFrame:
    """``df`` in the layout of steps; columns that are not given are NULL."""
    kinds = dict(f.split() for f in _STEPS.split(", "))
    return df.select(*(F.expr(str(columns.get(c, "NULL"))).cast(kind).alias(c) for c, kind in kinds.items()))


def _state(t: Trials, stored: DataFrame) -> DataFrame:
    """What is there before the changes; ``stored`` counts come with their test and the start of their treatment."""
    first = {"at": -(2**62), "log": -1}
    tests = t.treatment.select(F.col("id").alias("treatment_id"), "test_id", "start_day")
    return (
        _step(t.treatment, test_id="test_id", op="if(control, 'control', 'treatment')", x="id", y="start_day", **first)
        .unionByName(_step(t.inventory.join(tests, "treatment_id"), test_id="test_id", op="'lot'", x="inventory_id", y="treatment_id", seeds="seed_number", **first))
        .unionByName(_step(t.transfer, test_id="test_id", op="'edge'", x="source_id", y="target_id", seeds="seed_number", **first))
        .unionByName(_step(stored, test_id="test_id", op="'count'", x="treatment_id", y="greatest(start_day, count_day)", seeds="germinated", **first))
    )


def replay_changes(t: Trials, inventory_requests: DataFrame, transfer_requests: DataFrame, feed: DataFrame) -> tuple[DataFrame, Trials]:
    """Judge every change of the three logs in time order and apply the admitted ones.

    Requests have ``op`` in lower case (others than insert, delete and, for transfers, update are left
    out) and ``requested_at``; count submissions ``received_at``. At equal times seed lots come first, then
    transfers, then counts, each by id.

    Returns ``log``, ``change_id``, ``outcome`` (admitted, rejected or, for a count sent again, ignored) and the
    broken ``rule``, and the trials after all admitted changes.
    """
    lots = _step(
        inventory_requests.where(F.col("op").isin("insert", "delete")), test_id="test_id", at="unix_micros(requested_at)", log=0,
        change_id="request_id", op="op", x="inventory_id", y="treatment_id", seeds="seed_number",
    )
    edges = _step(
        transfer_requests.where(F.col("op").isin("insert", "update", "delete")), test_id="test_id", at="unix_micros(requested_at)", log=1,
        change_id="request_id", op="op", x="source_id", y="target_id", seeds="seed_number", new_x="new_source_id", new_y="new_target_id",
    )
    requests = storage.materialize(lots.unionByName(edges), "requests")
    # Requests can raise balances, so a submission is compared with those since the last request only.
    times = requests.groupBy("test_id").agg(F.collect_list("at").alias("times"))
    submissions = feed.drop("observer").withColumn("received_at", F.unix_micros("received_at"))
    staged, stored = count_feed.split_stored(storage.materialize(count_feed.settle(t, submissions, times=times, keep_stored=True), "submissions"))
    counts = _step(
        staged.where("candidate"), test_id="test_id", at="received_at", log=2, change_id="feed_id", op="'count'",
        x="treatment_id", y="count_day", seeds="germinated", new_x="discarded", new_y="int(followed)",
    )

    changes = requests.unionByName(counts)
    state = _state(t, stored).join(changes.select("test_id").distinct(), "test_id", "left_semi")
    rows = sum(df.count() for df in (changes, t.treatment, t.inventory, t.transfer, t.counts))
    steps, _ = trial_buckets(state.unionByName(changes), "test_id", rows=rows)
    replayed = storage.materialize(steps.groupBy("_bucket").applyInArrow(_replay, _RESULT), "replayed")

    judged = replayed.where("log = 2").select(
        F.col("change_id").alias("feed_id"), F.col("x").alias("treatment_id"), F.col("y").cast("int").alias("count_day"),
        F.col("seeds").cast("int").alias("germinated"), F.col("new_x").cast("int").alias("discarded"), F.col("at").alias("received_at"),
        (F.col("new_y") == 1).alias("followed"), F.coalesce("rule", F.lit(count_feed.ADMITTED)).alias("decision"),
    )
    resolved = count_feed.resolve(staged, judged, count_feed.RECEIVED)
    name = F.element_at(F.array(*map(F.lit, _LOGS)), F.col("log") + 1)
    outcomes = replayed.where("log < 2 and change_id is not null").select(
        name.alias("log"), "change_id", F.when(F.col("rule").isNull(), "admitted").otherwise("rejected").alias("outcome"), "rule"
    ).unionByName(resolved.select(
        F.lit(COUNT_LOG).alias("log"), F.col("feed_id").alias("change_id"),
        F.when(F.col("decision").isin(count_feed.ADMITTED, count_feed.IGNORED), F.col("decision")).otherwise("rejected").alias("outcome"),
        F.when(~F.col("decision").isin(count_feed.ADMITTED, count_feed.IGNORED), F.col("decision")).alias("rule"),
    ))
    final = replayed.where("change_id is null")

    def after(table: DataFrame, log: int, key: list[str]) -> DataFrame:
        own = final.where(F.col("log") == log).select("test_id", F.col("x").alias(key[0]), F.col("y").alias(key[1]), F.col("seeds").cast("int").alias("seed_number"))
        return table.join(own, key, "left_anti").select(*table.columns).unionByName(own.where("seed_number is not null").select(*table.columns))

    counted = resolved.where(F.col("decision") == count_feed.ADMITTED).select(*(F.col(c).cast(t.counts.schema[c].dataType) for c in t.counts.columns))
    return outcomes, t.with_tables(
        inventory=after(t.inventory, 0, ["inventory_id", "treatment_id"]),
        transfer=after(t.transfer, 1, ["source_id", "target_id"]),
        counts=t.counts.unionByName(counted),
    )
