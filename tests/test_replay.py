"""Changes that follow from each other: replayed in time order, published, and judged on what others published."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from seedbank.operators.replay import replay_changes
from seedbank.plans import change_jobs, trial_jobs
from seedbank.plans.snapshot import StaleSnapshot, read_snapshot, snapshot_path, trial_snapshot
from seedbank.storage import latest
from test_count_stream import FEED_SCHEMA, T0, random_feed, trial_rows, trials
from test_timeline import brute_status

LOTS = "request_id long, requested_at timestamp, op string, test_id long, inventory_id long, treatment_id long, seed_number int"
EDGES = (
    "request_id long, requested_at timestamp, op string, test_id long, source_id long, target_id long, seed_number int, "
    "new_source_id long, new_target_id long"
)


def random_requests(seed):
    rng = random.Random(seed)
    at = lambda: T0 + dt.timedelta(minutes=rng.randint(0, 500))
    treatments = [*range(1, 10), 42]
    lots = [
        (k, at(), rng.choice(["insert", "insert", "delete", "move"]), rng.choice([1, 1, 2]), rng.randint(1, 3), rng.choice(treatments), rng.choice([None, 5, 20, -1]))
        for k in range(60)
    ]
    edges = [
        (k, at(), rng.choice(["insert", "update", "delete"]), rng.choice([1, 1, 2]), rng.choice(treatments), rng.choice(treatments),
         rng.choice([None, 0, 3, 9, -2]), rng.choice([None, None, 1, 7]), rng.choice([None, None, 3, 9]))
        for k in range(120)
    ]
    return lots, edges


def plain_replay(tr, inv, trf, cnt, lots, edges, feed):
    """One change after the other, with the balances computed afresh each time."""
    test_of, start, control = {t[0]: t[1] for t in tr}, {t[0]: t[3] for t in tr}, {t[0] for t in tr if t[2]}
    inv, trf, cnt, out = {r[:2]: r[2] for r in inv}, {r[1:3]: (r[0], r[3]) for r in trf}, {r[:2]: r[2:] for r in cnt}, {}

    def negative(test, day=None):
        rows = [(*k, v) for k, v in inv.items()], [(t, *k, n) for k, (t, n) in trf.items()], [(*k, *v) for k, v in cnt.items()]
        return any(v[0] == test and v[3] < 0 for v in brute_status(tr, *rows, *([] if day is None else [day])).values())

    def attempt(table, changes, test, day=None):
        before = dict(table)
        for key, value in changes:
            table.pop(key, None)
            if value is not None:
                table[key] = value
        if negative(test, day):
            table.clear()
            table.update(before)
            return False
        return True

    steps = [(r[1], 0, r[0], r) for r in lots] + [(r[1], 1, r[0], r) for r in edges] + [(r[6], 2, r[0], r) for r in {r[0]: r for r in feed}.values()]
    for _, log, change_id, r in sorted(steps, key=lambda s: s[:3]):
        if log == 0:
            op, test, key, seeds = r[2], r[3], r[4:6], r[6] or 0
            if op not in ("insert", "delete"):
                continue
            sound = test_of.get(key[1]) == test and (op == "delete") == (key in inv) and (op == "delete" or seeds >= 0)
            ok = sound and attempt(inv, [(key, None if op == "delete" else seeds)], test)
        elif log == 1:
            op, test, key, seeds = r[2], r[3], r[4:6], r[6]
            own = trf.get(key, (None, 0))
            new = key if op == "insert" else (r[7] or key[0], r[8] or key[1])
            seeds = None if op == "delete" else seeds if seeds is not None else 0 if op == "insert" else own[1]
            sound = key not in trf if op == "insert" else own[0] == test
            if sound and op != "delete":
                sound = seeds >= 0 and (new == key or new not in trf) and not control.intersection(new)
                sound = sound and all(test_of.get(t) == test for t in new) and start[new[0]] < start[new[1]]
            ok = sound and attempt(trf, [(key, None)] * (op != "insert") + [(new, (test, seeds))] * (op != "delete"), test)
        else:
            key, value = r[1:3], r[3:5]
            ok = key[0] in test_of and None not in value and value[0] >= 0
            if ok and key in cnt:
                ok = "ignored" if cnt[key] == value else False
            elif ok:
                ok = attempt(cnt, [(key, value)], test_of[key[0]], key[1])
        out[("inventory_request", "transfer_request", "count_feed")[log], change_id] = ok if ok == "ignored" else "admitted" if ok else "rejected"
    return out, inv, trf, cnt


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_one_change_at_a_time(spark, seed):
    rows = trial_rows()
    lots, edges = random_requests(seed)
    feed = random_feed(seed)
    outcomes, after = replay_changes(
        trials(spark), spark.createDataFrame(lots, LOTS), spark.createDataFrame(edges, EDGES), spark.createDataFrame(feed, FEED_SCHEMA)
    )
    expected, inv, trf, cnt = plain_replay(*rows, lots, edges, feed)
    found = outcomes.collect()
    assert len(found) == len(expected) and {(r.log, r.change_id): r.outcome for r in found} == expected
    assert set(expected.values()) == {"admitted", "ignored", "rejected"}
    assert all((r.rule is None) == (r.outcome != "rejected") for r in found)
    assert {tuple(r[:2]): r[2] for r in after.inventory.collect()} == inv
    assert {(r.source_id, r.target_id): (r.test_id, r.seed_number) for r in after.transfer.collect()} == trf
    assert {tuple(r[:2]): tuple(r[2:]) for r in after.counts.collect()} == cnt


def test_changes_build_on_published_snapshots(spark):
    source = data_dir("sf0.001")
    before = trial_snapshot(spark, source).inventory.count()
    first = change_jobs.inventory_change(spark, source).count()
    base = latest(spark, "inventory_change", source)
    assert first and trial_jobs.seed_status(spark, base).count() > 0
    again = change_jobs.inventory_change(spark, source, base)
    # What was inserted is there now, and what was deleted is gone.
    assert again.where("first_rule in ('V2', 'missing')").count() > change_jobs.inventory_change(spark, source).where("first_rule in ('V2', 'missing')").count()
    with pytest.raises(StaleSnapshot):
        change_jobs.transfer_request_apply(spark, source, base)
    assert trial_snapshot(spark, source).inventory.count() == before


def test_update_run_and_difference(spark):
    source = data_dir("sf0.001")
    steps = change_jobs.trial_update_run(spark, source).collect()
    assert {r.step for r in steps} == {"lots", "transfers", "counts"} and len({(r.step, r.test_id) for r in steps}) == len(steps)
    new = latest(spark, change_jobs.UPDATE_RUN, source)
    last = {r.test_id: r.n for r in trial_jobs.seed_status(spark, new).groupBy("test_id").agg(F.sum("available").alias("n")).collect()}
    assert all(r.available == last.get(r.test_id) for r in steps if r.step == "counts")
    old, after = (read_snapshot(spark, snapshot_path(spark, p)) for p in (source, new))
    keys = {"germ_inventory": 2, "germ_transfer": None, "germ_count": 2}
    expected = set()
    for name in keys:
        pair = []
        for t in (old, after):
            rows = t.table(name).collect()
            pair.append({(r.source_id, r.target_id) if name == "germ_transfer" else tuple(r[:2]): tuple(r) for r in rows})
        a, b = pair
        expected |= {(name, "|".join(map(str, k)), "added" if k not in a else "removed" if k not in b else "changed") for k in a.keys() | b.keys() if a.get(k) != b.get(k)}
    found = change_jobs.snapshot_diff(spark, source).collect()
    assert len(found) == len(expected) and {(r.table_name, r.row_key, r.change) for r in found} == expected
    turned = change_jobs.snapshot_diff(spark, source, new, source)
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(r.table_name, r.row_key, swap[r.change], r.new_amount, r.old_amount) for r in turned.collect()} == {(r.table_name, r.row_key, r.change, r.old_amount, r.new_amount) for r in found}
    assert change_jobs.snapshot_diff(spark, source, new, new).collect() == []
