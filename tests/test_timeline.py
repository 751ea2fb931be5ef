"""The timeline, as-of status and final status agree with a plain-Python ledger on random trials."""

import random

from seedbank.operators import ledger
from trialdata import make_trials, treatment


def random_trial(seed: int):
    rng = random.Random(seed)
    treatments, inventory, transfers, counts = [], [], [], []
    next_id = 1
    for test in (1, 2, 3):
        ids = []
        for _ in range(rng.randint(3, 8)):
            treatments.append(treatment(next_id, rng.choice([0, 7, 14, 21, 28]), test_id=test))
            ids.append(next_id)
            next_id += 1
        for tid in ids:
            if rng.random() < 0.6:
                inventory.append((rng.randint(1, 3), tid, rng.randint(0, 60)))
        for _ in range(rng.randint(0, 10)):
            s, e = rng.sample(ids, 2)
            if all((s, e) != (x[1], x[2]) for x in transfers):
                transfers.append((test, s, e, rng.randint(0, 30)))
        for tid in ids:
            for day in rng.sample(range(0, 40), rng.randint(0, 5)):
                counts.append((tid, day, rng.randint(0, 15), rng.randint(0, 2)))
    return treatments, inventory, transfers, counts


def brute_status(treatments, inventory, transfers, counts, day=None):
    start = {t[0]: t[3] for t in treatments}
    test = {t[0]: t[1] for t in treatments}
    book = []
    for lot, tid, n in inventory:
        book.append((tid, start[tid], "flow", n))
    for _, s, e, n in transfers:
        book.append((e, start[e], "flow", n))
        book.append((s, max(start[s], start[e]), "flow", -n))
    for tid, d, g, _ in counts:
        book.append((tid, max(start[tid], d), "germ", g))
    out = {}
    for tid, eff, kind, n in book:
        if day is not None and eff > day:
            continue
        total, germ, flows = out.get(tid, (0, None, 0))
        if kind == "flow":
            out[tid] = (total + n, germ, flows + 1)
        else:
            out[tid] = (total, (germ or 0) + n, flows)
    return {tid: (test[tid], total, germ, total - (germ or 0)) for tid, (total, germ, flows) in out.items() if flows}


def test_timeline_matches_brute_force(spark):
    for seed in (1, 2, 3):
        tr, inv, trf, cnt = random_trial(seed)
        t = make_trials(spark, test=[(1, None, None), (2, None, None), (3, None, None)], treatment=tr,
                        inventory=inv, transfer=trf, count=cnt)
        final = {r.id: (r.test_id, r.total, r.germinated, r.available) for r in ledger.seed_status(t).collect()}
        assert final == brute_status(tr, inv, trf, cnt)
        timeline = ledger.seed_status_timeline(t).collect()
        by_id = {}
        for r in timeline:
            by_id.setdefault(r.id, []).append(r)
        for day in range(0, 45):
            want = brute_status(tr, inv, trf, cnt, day)
            got = {}
            for tid, rows in by_id.items():
                for r in rows:
                    if r.day <= day and (r.next_day is None or day < r.next_day):
                        got[tid] = (r.test_id, r.total, r.germinated, r.available)
            assert got == want, (seed, day)
        for day in (0, 14, 30):
            asof = {r.id: (r.test_id, r.total, r.germinated, r.available) for r in ledger.seed_status(t, day).collect()}
            assert asof == brute_status(tr, inv, trf, cnt, day)
        last = {r.id: (r.test_id, r.total, r.germinated, r.available) for r in timeline if r.next_day is None}
        assert last == final
