"""The count stream decides like a one-at-a-time judge, in micro-batches and after a restart."""

import datetime as dt
import os
import random
import tempfile

from seedbank.streaming.count_feed import CountStream, judge
from test_timeline import brute_status
from trialdata import branching, make_trials, treatment

FEED_SCHEMA = (
    "feed_id long, treatment_id long, count_day int, germinated int, discarded int, observer string, "
    "received_at timestamp"
)
T0 = dt.datetime(2024, 3, 1)


def trial_rows():
    tr = [treatment(i, s, test_id=1 + (i > 6)) for i, s in [(1, 0), (2, 7), (3, 14), (4, 7), (5, 0), (6, 7),
                                                             (7, 0), (8, 10), (9, 20)]]
    inv = [(1, 1, 40), (1, 5, 10), (2, 7, 30)]
    trf = [(1, 1, 2, 20), (1, 2, 3, 10), (1, 1, 4, 5), (2, 7, 8, 15), (2, 8, 9, 5)]
    cnt = [(1, 3, 2, 0), (7, 5, 1, 0), (8, 12, 3, 0)]
    return tr, inv, trf, cnt


def random_feed(seed: int):
    rng = random.Random(seed)
    feed, fid = [], 0
    ids = list(range(1, 10)) + [42]
    for n in range(120):
        fid += 1
        tid = rng.choice(ids + [1, 1, 1, 7])  # treatment 1 is sent most often
        row = (fid, tid, rng.randint(0, 30), rng.choice([0, 1, 2, 3, 5, 8, 13, None, -1]), rng.choice([0, 0, 1, None]),
               "sensor", T0 + dt.timedelta(minutes=rng.randint(0, 500)))
        feed.append(row)
        if rng.random() < 0.3:
            fid += 1
            feed.append((fid, *row[1:6], row[6] + dt.timedelta(minutes=rng.randint(1, 50))))  # re-send
        if rng.random() < 0.1:
            feed.append(row)  # the same message delivered twice
    return feed


def brute_judge(tr, inv, trf, cnt, feed):
    test_of = {t[0]: t[1] for t in tr}
    stored = {(c[0], c[1]): (c[2], c[3]) for c in cnt}
    counts = list(cnt)
    out = {}
    for f in sorted({r[0]: r for r in feed}.values(), key=lambda r: (r[6], r[0])):
        fid, tid, day, g, d = f[:5]
        if tid not in test_of:
            out[fid] = "unknown_treatment"
        elif g is None or d is None or g < 0:
            out[fid] = "invalid_value"
        elif (tid, day) in stored:
            out[fid] = "ignored" if stored[(tid, day)] == (g, d) else "duplicate_key"
        else:
            status = brute_status(tr, inv, trf, counts + [(tid, day, g, d)], day)
            if any(v[3] < 0 for v in status.values() if v[0] == test_of[tid]):
                out[fid] = "overcount"
            else:
                out[fid] = "admitted"
                stored[(tid, day)] = (g, d)
                counts.append((tid, day, g, d))
    return out


def trials(spark):
    tr, inv, trf, cnt = trial_rows()
    return make_trials(spark, test=[(1, None, None), (2, None, None)], treatment=tr, inventory=inv, transfer=trf,
                       count=cnt)


def test_judge_matches_one_at_a_time(spark):
    tr, inv, trf, cnt = trial_rows()
    for seed in (1, 2, 3, 4):
        feed = random_feed(seed)
        got = {r.feed_id: r.decision for r in judge(trials(spark), spark.createDataFrame(feed, FEED_SCHEMA)).collect()}
        assert got == brute_judge(tr, inv, trf, cnt, feed), seed


def test_documented_overcounts(spark):
    feed = spark.createDataFrame(
        [(1, 1, 10, 11, 0, None, T0), (2, 3, 12, 5, 0, None, T0 + dt.timedelta(seconds=1))], FEED_SCHEMA
    )
    assert {r.decision for r in judge(branching(spark), feed).collect()} == {"overcount"}


def test_stream_in_batches_and_restart(spark):
    tr, inv, trf, cnt = trial_rows()
    feed = random_feed(7)
    feed_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ordered = sorted(feed, key=lambda r: (r[6], r[0]))
    half = len(ordered) // 2
    # Keep every copy of a message in the file of its first copy.
    first_half_ids = {r[0] for r in ordered[:half]}
    parts = [[r for r in feed if r[0] in first_half_ids], [r for r in feed if r[0] not in first_half_ids]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(feed_dir, f"part{i}"))
    paths = []
    for i in range(2):
        d = os.path.join(feed_dir, f"part{i}")
        paths += [os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")]
    stream_dir = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    for i, p in enumerate(sorted(paths, key=lambda p: "part1" in p)):
        os.link(p, os.path.join(stream_dir, f"count_feed{i}.parquet"))
        os.utime(os.path.join(stream_dir, f"count_feed{i}.parquet"), (1000 + i, 1000 + i))
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = CountStream(spark, trials(spark), state)
    stream.run(f"{stream_dir}/count_feed*.parquet", max_files_per_trigger=1)
    decisions = {r.feed_id: r.decision for r in stream.decisions().collect()}
    assert len(decisions) == stream.decisions().count()
    assert decisions == brute_judge(tr, inv, trf, cnt, feed)
    assert stream.decisions().select("batch_id").distinct().count() == 2
    before = stream.decisions().count()
    CountStream(spark, trials(spark), state).run(f"{stream_dir}/count_feed*.parquet", max_files_per_trigger=1)
    assert stream.decisions().count() == before
    admitted = stream.admitted().collect()
    live = {r.id: (r.total, r.germinated, r.available) for r in stream.status().collect()}
    want = brute_status(tr, inv, trf, cnt + [(r.treatment_id, r.count_day, r.germinated, r.discarded) for r in admitted])
    assert live == {k: v[1:] for k, v in want.items()}
