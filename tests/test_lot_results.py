"""Lots followed through a trial, effects of conditions, imported trials and saved viability tests, against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from seedbank.operators.germination import germination_effects, lot_germination
from seedbank.plans import change_jobs, dataview_jobs, trial_jobs
from seedbank.plans.snapshot import trial_snapshot
from seedbank.storage import latest
from trialdata import make_trials, treatment


def plain_lots(t):
    """Each treatment's mix of lots, worked out forwards in the order of the start days."""
    start = {r.id: r.start_day for r in t.treatment.collect()}
    test = {r.id: r.test_id for r in t.treatment.collect()}
    mix, stocked, germinated = defaultdict(lambda: defaultdict(float)), defaultdict(int), defaultdict(float)
    for r in t.inventory.collect():
        mix[r.treatment_id][r.inventory_id] += r.seed_number
        stocked[test[r.treatment_id], r.inventory_id] += r.seed_number
    moves, counts = defaultdict(list), defaultdict(int)
    for r in t.transfer.collect():
        if start[r.source_id] < start[r.target_id]:
            moves[r.source_id].append((r.target_id, r.seed_number))
    for r in t.counts.collect():
        counts[r.treatment_id] += r.germinated
    for k in sorted(start, key=start.get):
        total = sum(mix[k].values())
        shares = {lot: n / total for lot, n in mix[k].items()} if total else {None: 1.0}
        for lot, share in shares.items():
            germinated[test[k], lot] += share * counts[k]
            for target, n in moves[k]:
                mix[target][lot] += share * n
    return {
        key: (stocked.get(key, 0), germinated[key], germinated[key] / stocked[key] if stocked.get(key) else None)
        for key in stocked.keys() | {key for key, n in germinated.items() if key[1] is None and n > 0}
    }


def close(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        for a, b in zip(np.atleast_1d(found[key]), np.atleast_1d(values), strict=True):
            assert a is b is None or a == pytest.approx(b, rel=1e-9, abs=1e-9), key


def test_lots_equal_a_forward_walk(spark):
    rng = random.Random(4)
    rows = [treatment(k, rng.randint(0, 12), test_id=1 + k % 2) for k in range(1, 21)]
    invented = make_trials(
        spark, test=[(1, None, None), (2, None, None)], treatment=rows,
        inventory=[(rng.randint(1, 5), k, rng.choice([0, 10, 40])) for k in range(1, 9)],
        transfer=[(1 + a % 2, a, b, rng.choice([0, 3, 9])) for a in range(1, 21) for b in range(1, 21) if a % 2 == b % 2 and rng.random() < 0.3],
        count=[(k, day, rng.randint(0, 4), 0) for k in range(1, 21) for day in (5, 9)],
    )
    for t in (invented, trial_snapshot(spark, data_dir("sf0.001")), trial_snapshot(spark, data_dir("odd"))):
        close({(r.test_id, r.inventory_id): (r.stocked, r.germinated, r.rate) for r in lot_germination(t).collect()}, plain_lots(t))


def test_effects_are_at_the_least_loss(spark):
    """At the best effects no single one can be changed with gain; the levels' odds multiply to 1."""
    source = data_dir("sf0.001")
    t = trial_snapshot(spark, source)
    rows = {r.id: r for r in t.treatment.collect()}
    used = [(rows[r.id], r.total, r.germinated) for r in trial_jobs.viability(spark, source).collect() if r.total > 0 and 0 <= r.germinated <= r.total]
    measures = [(r.day_length / 10, r.day_temp / 10, (r.day_temp if r.night_temp is None else r.night_temp) / 10) for r, _, _ in used]
    columns, names = [np.ones(len(used))], [None]
    for factor in ("test_id", "moisture", "substrate", "day_light"):
        for level in sorted({getattr(r, factor) for r, _, _ in used}):
            columns.append(np.array([float(getattr(r, factor) == level) for r, _, _ in used]))
            names.append((factor, level))
    x = np.column_stack([*columns, np.array(measures)])
    names += [(c, None) for c in ("day_length", "day_temp", "night_temp")]
    n, g = np.array([u[1] for u in used], float), np.array([u[2] for u in used], float)
    shrink = np.array([0.0] + [1.0] * (len(names) - 1))
    effects = np.zeros(len(names))
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ effects))
        effects -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(shrink), x.T @ (n * p - g) + shrink * effects)
    found = germination_effects(t).collect()
    expected = {name: math.exp(e) for name, e in zip(names, effects) if name and name[0] != "test_id"}
    close({(r.factor, r.level): r.odds_ratio for r in found}, expected)
    for r in found:
        assert r.treatments == sum(r.level is None or getattr(u[0], r.factor) == r.level for u in used)


def test_effects_without_contrast(spark):
    world = dict(test=[(1, None, None)], treatment=[treatment(1, 0), treatment(2, 0, moisture="gel")], inventory=[(1, 1, 10), (1, 2, 10)])
    assert germination_effects(make_trials(spark, **world)).isEmpty()
    everything = germination_effects(make_trials(spark, **world, count=[(1, 3, 10, 0), (2, 3, 10, 0)])).collect()
    assert len(everything) == 7 and all(r.odds_ratio == pytest.approx(1, abs=1e-5) for r in everything)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_imported_trials_behave_as_their_originals(spark, size):
    source = data_dir(size)
    t = trial_snapshot(spark, source)
    decisions = {r.test_id: r for r in change_jobs.trial_import(spark, source).collect()}
    path = latest(spark, "trial_import", source)
    after = trial_snapshot(spark, path)
    ids = {(r.kind, r.delivered_id): r.new_id for r in spark.read.parquet(f"{path}/ids").collect()}
    rows = {r.id: r for r in t.treatment.collect()}
    broken = defaultdict(set)
    for r in t.transfer.collect():
        a, b = rows[r.source_id], rows[r.target_id]
        broken[r.test_id] |= {rule for rule, fails in (("V8", a.control or b.control), ("V9", a.start_day >= b.start_day)) if fails}
    status = trial_jobs.seed_status(spark, source).collect()
    for r in status:
        broken[r.test_id] |= {"V10"} if r.available < 0 else set()
    timeline = [r for r in trial_jobs.seed_status_timeline(spark, source).collect() if r.available < 0]
    for r in t.counts.collect():
        test = rows[r.treatment_id].test_id
        if any(p.test_id == test and p.day <= r.count_day and (p.next_day is None or r.count_day < p.next_day) for p in timeline):
            broken[test].add("V11")
    assert decisions.keys() == {r.id for r in t.test.collect()}
    for test, r in decisions.items():
        rule = next((rule for rule in ("V8", "V10", "V9", "V11") if rule in broken[test]), None)
        assert (r.first_rule, r.admitted, r.new_test_id) == (rule, rule is None, ids.get(("test", test)))
        assert r.treatments == sum(row.test_id == test for row in rows.values())
    assert sum(r.transfers for r in decisions.values()) == t.transfer.count() and sum(r.counts for r in decisions.values()) == t.counts.count()
    new_tests = [v for (kind, _), v in ids.items() if kind == "test"]
    assert len(set(new_tests)) == len(new_tests) > 0 and min(new_tests) > max(decisions)
    balances = {(r.test_id, r.id): tuple(r[2:]) for r in status}
    copies = {(ids["test", test], ids["treatment", k]): v for (test, k), v in balances.items() if ("test", test) in ids}
    assert {(r.test_id, r.id): tuple(r[2:]) for r in trial_jobs.seed_status(spark, path).collect()} == balances | copies
    assert not t.counts.exceptAll(after.counts).take(1) and not t.inventory.exceptAll(after.inventory).take(1)


def test_saved_viability_tests_read_back(spark):
    source = data_dir("sf0.001")
    t = trial_snapshot(spark, source)
    saved = dataview_jobs.trial_viability_save(spark, source).collect()
    top = max([r.key_value for r in dataview_jobs.dataview_current(spark, source).collect() if r.dataview == "get_viability_test"] + [0])
    rows = {r.id: r for r in t.treatment.collect()}
    wrong = {r.test_id for r in trial_jobs.seed_status(spark, source).collect() if r.available < 0}
    wrong |= {r.test_id for r in t.transfer.collect() if rows[r.source_id].start_day >= rows[r.target_id].start_day}
    last = defaultdict(int)
    for r in t.counts.collect():
        last[rows[r.treatment_id].test_id] = max(last[rows[r.treatment_id].test_id], r.count_day)
    dates = {r.id: r.start_date for r in t.test.collect()}
    lots = sorted((k, v) for k, v in plain_lots(t).items() if k[1] is not None and v[0] > 0 and k[0] in last and k[0] not in wrong)
    assert [(r.test_id, r.inventory_id) for r in sorted(saved)] == [k for k, _ in lots] and lots
    for n, (r, ((test, _), (stocked, _, rate))) in enumerate(zip(sorted(saved), lots), 1):
        date = dates[test] and dt.datetime.combine(dates[test], dt.time()) + dt.timedelta(days=last[test])
        assert (r.inventory_viability_id, r.tested_date, r.seeds_tested) == (top + n, date, stocked)
        assert r.percent_viable == pytest.approx(100 * rate) and -1e-9 <= r.percent_viable <= 100 + 1e-9
    path = latest(spark, "trial_viability", source)
    read = dataview_jobs.typed_ingest(spark, path, "get_viability_test").collect()
    columns = ("inventory_viability_id", "inventory_id", "tested_date", "seeds_tested", "percent_viable")
    assert sorted(tuple(r[c] for c in columns) for r in read) == sorted(tuple(r[c] for c in columns) for r in saved)
