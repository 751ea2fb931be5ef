"""Jobs over tables that grow with the trials neither gather them in the driver nor shuffle rows more than needed."""

import datetime as dt
import re

from pyspark.sql import functions as F

from seedbank.operators import audits, ledger
from seedbank.operators.balances import Balances
from seedbank.operators.imports import failing_tests
from seedbank.plans.snapshot import classify
from seedbank.streaming.count_feed import FEED_SCHEMA, bookings, settle, split_stored
from seedbank.trials import COUNT
from trialdata import branching


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_submissions_are_not_shuffled_to_find_copies(spark):
    # Submissions made up for the test; the first one arrives twice.
    row = (1, 1, 10, 11, 0, None, dt.datetime(2024, 3, 1))
    settled = settle(branching(spark), spark.createDataFrame([row, row, (2, *row[1:])], FEED_SCHEMA))
    assert "hashpartitioning(feed_id" not in plan(settled)
    assert sorted(r.feed_id for r in settled.collect()) == [1, 2]


def test_submissions_meet_stored_counts_where_their_treatment_is(spark):
    # Submissions made up for the test.
    sent = spark.createDataFrame([(n, 1, 10, 11, 0, None, dt.datetime(2024, 3, n)) for n in (1, 2)], FEED_SCHEMA)
    assert not re.search(r"hashpartitioning\([^)]*count_day", plan(settle(branching(spark), sent)))


def test_other_changes_need_no_second_sort_of_submissions(spark):
    # Submissions made up for the test; seeds may have been added between the two.
    sent = spark.createDataFrame([(n, 1, 10, 11, 0, None, dt.datetime(2024, 3, n)) for n in (1, 3)], FEED_SCHEMA)
    times = spark.createDataFrame([(1, [dt.datetime(2024, 3, 2)])], "test_id long, times array<timestamp>")
    settled = settle(branching(spark), sent, times=times)
    assert len(re.findall(r"Sort \[treatment_id#\d+L? ASC NULLS FIRST, count_day", plan(settled))) == 1
    assert [r.candidate for r in settled.collect()] == [True, True]


def test_submissions_are_sorted_once_and_bring_stored_counts_along(spark):
    t = branching(spark)
    # A submission made up for the test.
    sent = spark.createDataFrame([(1, 1, 10, 11, 0, None, dt.datetime(2024, 3, 1))], FEED_SCHEMA)
    settled = settle(t, sent, keep_stored=True)
    assert len(re.findall(r"\bSort \[", plan(settled))) == 1
    submissions, stored = split_stored(settled)
    assert [r.feed_id for r in submissions.collect()] == [1]
    assert sorted(stored.select(*t.counts.columns).collect()) == sorted(t.counts.collect())


def test_stored_counts_are_booked_without_another_join_or_sum(spark):
    t = branching(spark)
    stored = t.counts.join(t.treatment.select(F.col("id").alias("treatment_id"), "test_id", "start_day"), "treatment_id").localCheckpoint()
    booked = bookings(t, stored)
    # Lots meet their treatment, and transfers both of theirs; in and out are read from the same transfers.
    assert "HashAggregate" not in plan(booked) and plan(booked).count("SortMergeJoin") == 5
    assert booked.where("flow_rows = 0").count() == t.counts.count()


def test_a_count_can_overdraw_later_days():
    booked = [(1, 0, 10, 1), (1, 7, -8, 1), (2, 0, 5, 1)]
    counted, by_hand = Balances([1, 2], [0, 5, 7], booked), Balances([1, 2], [0, 5, 7], booked)
    assert counted.count(1, 0, 5, 6)
    by_hand.book(1, 5, -6, 0)
    assert counted.overdrawn.tolist() == by_hand.overdrawn.tolist() == [0, 0, 1]
    assert not counted.count(2, 0, 7, 1) and counted.count(2, 0, 5, 1)


def test_counts_are_judged_on_balances_booked_at_once():
    booked = [(1, 0, 10, 1), (1, 5, -4, 1), (2, 5, 4, 1), (2, 7, -1, 0)]
    at_once, one_by_one = Balances([1, 2], [0, 5, 7], booked), Balances([1, 2], [0, 5, 7])
    for row in booked:
        one_by_one.book(*row)
    for name in ("available", "bookings", "overdrawn"):
        assert getattr(at_once, name).tolist() == getattr(one_by_one, name).tolist()
    assert not at_once.count(2, 5, 7, 4)
    assert at_once.count(2, 5, 7, 3)
    assert at_once.available.tolist() == [[10, 6, 6], [0, 4, 0]]


def test_treatments_are_not_broadcast(spark):
    t = branching(spark)
    for df in (ledger.ledger(t), ledger.seed_status_timeline(t), audits.audit_overcount(t), failing_tests(t).select("test_id")):
        assert "BroadcastHashJoin" not in plan(df)


def test_final_balances_need_no_join(spark):
    for status in (ledger.seed_status(branching(spark)), ledger.seed_status_compat(branching(spark))):
        assert "Join" not in plan(status)


def test_balances_are_summed_in_one_table(spark):
    for status in (ledger.seed_status(branching(spark)), ledger.seed_status_compat(branching(spark))):
        assert plan(status).count("Exchange") == 1


def test_loaded_rows_are_not_held_in_a_table(spark):
    counts = branching(spark).counts
    loaded = classify(counts.unionByName(counts), COUNT, [])
    assert "HashAggregate" not in plan(loaded) and plan(loaded).count("Exchange") == 1
    assert {(r.copies, r.outcome) for r in loaded.collect()} == {(2, "kept")}
