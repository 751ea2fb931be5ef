"""Corrections of counts and changes to treatments, a trial's changes whole or not at all."""

import datetime as dt
import random

from conftest import data_dir
from seedbank.operators.changes import guarded_count_correction
from seedbank.operators.treatments import change_treatments
from seedbank.plans import stream_jobs
from seedbank.streaming.count_feed import CountStream
from test_count_stream import FEED_SCHEMA, T0, brute_judge, random_feed, trial_rows, trials
from test_timeline import brute_status
from trialdata import make_trials, treatment


def test_count_corrections_equal_a_plain_version(spark):
    tr, inv, trf, cnt = trial_rows()
    test_of = {t[0]: t[1] for t in tr}
    outcomes = set()
    for seed in range(6):
        rng = random.Random(seed)
        feed = [r for r in random_feed(seed) if rng.random() < (0.1, 0.5)[seed % 2]] + [(999, 1, 3, rng.choice([1, 2]), 0, None, T0 + dt.timedelta(days=9))]
        last = {}
        for r in sorted(feed, key=lambda r: (r[6], r[0])):
            if r[1] in test_of and None not in r[3:5] and r[3] >= 0:
                last[r[1:3]] = r[3:5]
        stored, expected, after = {r[:2]: r[2:] for r in cnt}, {}, {}
        for test in {test_of[k[0]] for k in last}:
            own = {k: v for k, v in last.items() if test_of[k[0]] == test}
            changed = {k: v for k, v in own.items() if stored.get(k) != v}
            whole = {**stored, **changed}
            short = lambda *day: any(v[0] == test and v[3] < 0 for v in brute_status(tr, inv, trf, [(*k, *v) for k, v in whole.items()], *day).values())
            rule = "V11" if any(short(day) for _, day in changed) else "V10" if changed and short() else None
            new = sum(k not in stored for k in changed)
            expected[test] = (new, len(changed) - new, len(own) - len(changed), rule is None, rule)
            after |= changed if rule is None else {}
        decisions, counts = guarded_count_correction(trials(spark), spark.createDataFrame(feed, FEED_SCHEMA))
        assert {r.test_id: tuple(r[1:]) for r in decisions.collect()} == expected
        assert {tuple(r[:2]): tuple(r[2:]) for r in counts.collect()} == {**stored, **after}
        outcomes |= {x[-1] for x in expected.values()}
    assert len(outcomes) > 1


def test_treatment_changes(spark):
    t = make_trials(
        spark,
        test=[(k, None, None) for k in range(1, 8)],
        moisture=[("H2O", None)], substrate=[("paper", None)], light=[("cool white", None)],
        treatment=[treatment(10 * k + j, 7 * j, test_id=k) for k in range(1, 8) for j in (0, 1)],
        transfer=[(k, 10 * k, 10 * k + 1, 0) for k in range(1, 8)],
    )
    rows = {r.id: r.asDict() for r in t.treatment.collect()}
    updated = [
        {**rows[10], "start_day": 3, "moisture": "H2O", "day_temp": 31},
        {**rows[20], "start_day": 7},  # no longer before its target
        {**rows[30], "control": True},  # sends seeds
        {**rows[40], "moisture": "h2o"},
        {**rows[50], "day_length": 24},  # with a night temperature
        {**rows[60], "description": " "},
        {**rows[70], "test_id": 1},  # a treatment of another trial
    ]
    inserted = [{k: v for k, v in rows[10].items() if k not in ("id", "control")} | {"test_id": test} for test in (1, 1, 7)]
    kinds = t.treatment.schema
    decisions, after = change_treatments(
        t, spark.createDataFrame([[r[c] for c in kinds.names] for r in updated], kinds), spark.createDataFrame(inserted, "test_id long, start_day int, moisture string, substrate string, day_length int, day_light string, day_temp int, night_temp int, description string"), 500
    )
    found = {r.test_id: (r.updated, r.inserted, r.first_rule) for r in decisions.collect()}
    assert found == {1: (1, 2, None), 2: (1, 0, "V9"), 3: (1, 0, "V8"), 4: (1, 0, "V3"), 5: (1, 0, "V7"), 6: (1, 0, "V5"), 7: (0, 1, None)}
    result = {r.id: r for r in after.collect()}
    new = result.keys() - rows.keys()
    assert new == {501, 502, 503} and not any(result[k].control for k in new)
    assert result[10].start_day == 3 and result[10].day_temp == 31
    assert all(result[k].asDict() == rows[k] for k in rows if k != 10)


def test_stream_by_arrival(spark, tmp_path):
    """Files come in two batches; the second brings older messages, and some again."""
    tr, inv, trf, cnt = trial_rows()
    feed = list({r[0]: r for r in random_feed(9)}.values())
    rng = random.Random(9)
    files = [(k % 6, r[0], T0 + dt.timedelta(days=10 + k % 6 // 2)) for k, r in enumerate(rng.sample(feed, len(feed) - 5))]
    files += [(6, f, T0 + dt.timedelta(days=14)) for _, f, _ in files[::4]] + [(6, 10**6, T0)]
    path = tmp_path / "arrivals"
    schema = "file_id long, feed_id long, arrived_at timestamp"
    stream = CountStream(spark, trials(spark), str(tmp_path / "state"), spark.createDataFrame(feed, FEED_SCHEMA))
    for part in ([f for f in files if f[0] < 3], [f for f in files if f[0] >= 3]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(path))
        stream.run(str(path))
    first = {}
    for batch in (range(3), range(3, 7)):
        for file_id, feed_id, at in sorted((f for f in files if f[0] in batch), key=lambda f: (f[2], f[0])):
            first.setdefault(feed_id, (batch[0], at, file_id))
    # Numbering the messages by their arrival lets the plain version judge them in that order.
    order = sorted((r for r in feed if r[0] in first), key=lambda r: (*first[r[0]], r[6], r[0]))
    expected = brute_judge(tr, inv, trf, cnt, [(r[0], *r[1:6], T0 + dt.timedelta(seconds=k)) for k, r in enumerate(order)])
    found = stream.decisions().collect()
    assert len(found) == len(expected) and {r.feed_id: r.decision for r in found} == expected
    assert all(r.file_id == first[r.feed_id][2] for r in found)
    stream.run(str(path))
    assert stream.decisions().count() == len(expected)


def test_arrival_job_covers_every_delivered_message(spark):
    source = data_dir("sf0.001")
    listed = spark.read.parquet(f"{source}/count_delivery.parquet").join(spark.read.parquet(f"{source}/count_feed.parquet"), "feed_id", "left_semi")
    found = stream_jobs.count_stream_by_arrival(spark, source)
    assert found.count() == listed.select("feed_id").distinct().count() == found.select("feed_id").distinct().count()
    assert found.where("(outcome = 'rejected') <> (reason is not null)").isEmpty()
