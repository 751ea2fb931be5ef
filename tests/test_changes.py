"""Guarded changes: each documented bad change is rejected by the expected rule; good ones apply."""

import datetime as dt

import pytest

from seedbank.operators import changes
from trialdata import branching

REQ_SCHEMA = (
    "request_id long, requested_at timestamp, op string, test_id long, source_id long, target_id long, "
    "seed_number int, new_source_id long, new_target_id long"
)
FEED_SCHEMA = "feed_id long, treatment_id long, count_day int, germinated int, discarded int, received_at timestamp"
T0 = dt.datetime(2024, 1, 1)


def requests(spark, rows):
    full = [(i, T0 + dt.timedelta(minutes=i), *r) for i, r in enumerate(rows, start=1)]
    return spark.createDataFrame(full, REQ_SCHEMA)


def decision(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].admitted, rows[0].first_rule


@pytest.mark.parametrize(
    "edge, rule",
    [((3, 4, 100), "V10"), ((2, 1, 0), "V9"), ((1, 6, 0), "V8"), ((6, 3, 0), "V8"), ((1, 2, 3), "V2"),
     ((1, 3, -1), "V6")],
)
def test_transfer_insert_rejections(spark, edge, rule):
    s, e, n = edge
    decisions, _ = changes.guarded_transfer_insert(branching(spark), requests(spark, [("insert", 1, s, e, n, None, None)]))
    assert decision(decisions) == (False, rule)


def test_transfer_insert_admitted(spark):
    decisions, new = changes.guarded_transfer_insert(
        branching(spark), requests(spark, [("insert", 1, 1, 3, None, None, None)])
    )
    assert decision(decisions) == (True, None)
    assert (1, 1, 3, 0) in {tuple(r) for r in new.collect()}


def test_redirect_backwards_is_rejected(spark):
    decisions, _ = changes.guarded_transfer_update(
        branching(spark), requests(spark, [("update", 1, 2, 3, None, None, 1)])
    )
    assert decision(decisions) == (False, "V9")


def test_update_of_missing_edge(spark):
    decisions, _ = changes.guarded_transfer_update(
        branching(spark), requests(spark, [("update", 1, 4, 5, 1, None, None)])
    )
    assert decision(decisions) == (False, "missing")


def test_later_update_applies_to_the_result(spark):
    decisions, new = changes.guarded_transfer_update(
        branching(spark), requests(spark, [("update", 1, 3, 5, 4, None, None), ("update", 1, 3, 5, 2, None, None)])
    )
    assert decision(decisions) == (True, None)
    assert (1, 3, 5, 2) in {tuple(r) for r in new.select("test_id", "source_id", "target_id", "seed_number").collect()}


def test_delete_transfer_that_was_passed_on(spark):
    decisions, _ = changes.guarded_transfer_delete(branching(spark), requests(spark, [("delete", 1, 1, 2, None, None, None)]))
    assert decision(decisions) == (False, "V12")


def test_delete_leaf_transfer(spark):
    decisions, new = changes.guarded_transfer_delete(
        branching(spark), requests(spark, [("delete", 1, 3, 5, None, None, None)] * 2)
    )
    assert decision(decisions) == (True, None)
    assert (3, 5) not in {(r.source_id, r.target_id) for r in new.collect()}


def test_delete_treatment_that_fed_others(spark):
    decisions, _ = changes.cascade_delete(branching(spark), spark.createDataFrame([(1,)], "id long"))
    row = decisions.collect()[0]
    assert (row.treatments, row.inventory_rows, row.counts, row.transfers, row.admitted) == (1, 2, 1, 1, False)


def test_make_fed_treatment_a_control(spark):
    decisions, _ = changes.guarded_treatment_update(
        branching(spark), spark.createDataFrame([(1, True, None)], "id long, control boolean, start_day int")
    )
    assert decision(decisions) == (False, "V8")


@pytest.mark.parametrize("tid, day", [(2, 9), (2, 10), (3, 9), (3, 10)])
def test_move_start_before_source(spark, tid, day):
    decisions, _ = changes.guarded_treatment_update(
        branching(spark), spark.createDataFrame([(tid, None, day)], "id long, control boolean, start_day int")
    )
    assert decision(decisions) == (False, "V9")


@pytest.mark.parametrize("count", [(1, 10, 11), (3, 12, 5), (1, 10, 2)])
def test_count_inserts_that_overdraw(spark, count):
    tid, day, g = count
    feed = spark.createDataFrame([(1, tid, day, g, 0, T0)], FEED_SCHEMA)
    decisions, _ = changes.guarded_count_insert(branching(spark), feed)
    assert [(r.test_id, r.admitted) for r in decisions.collect()] == [(1, False)]


def test_count_insert_admitted_and_unknown_treatment(spark):
    feed = spark.createDataFrame([(1, 4, 20, 1, 0, T0), (2, 99, 20, 1, 0, T0)], FEED_SCHEMA)
    decisions, new = changes.guarded_count_insert(branching(spark), feed)
    assert sorted((r.test_id or 0, r.candidates, r.admitted) for r in decisions.collect()) == [(0, 1, False), (1, 1, True)]
    assert (4, 20, 1, 0) in {tuple(r) for r in new.collect()}


def test_rename_cascades(spark):
    after = changes.cascade_rename(branching(spark), {"moisture": {"H2O": "foo"}})
    assert {r.moisture for r in after.treatment.collect()} == {"foo"}
    assert [r.name for r in after.moisture.collect()] == ["foo"]


def test_rename_onto_existing_name_is_refused(spark):
    with pytest.raises(changes.ChangeRefused):
        changes.cascade_rename(branching(spark), {"moisture": {"H2O": "H2O"}})


def test_assign_identity_numbers_in_order(spark):
    rows = spark.createDataFrame([(t, s, o) for t, s, o in [(2, 0, 9), (1, 5, 3), (1, 0, 8), (2, 0, 4)]],
                                 "test_id long, start_day int, original_id long")
    got = changes.assign_identity(spark, 100, rows, ["test_id", "start_day", "original_id"], id_column="new_id")
    assert sorted((r.original_id, r.new_id) for r in got.collect()) == [(3, 102), (4, 103), (8, 101), (9, 104)]
    with pytest.raises(changes.ChangeRefused):
        changes.assign_identity(spark, 100, rows.withColumn("new_id", rows.original_id), ["test_id"],
                                id_column="new_id")


def test_request_replay_in_order(spark):
    reqs = requests(spark, [
        ("insert", 1, 1, 3, 0, None, None),
        ("delete", 1, 1, 3, None, None, None),
        ("update", 1, 3, 5, 0, None, 4),
    ])
    decisions, new = changes.apply_transfer_requests(branching(spark), reqs)
    assert decision(decisions) == (True, None)
    edges = {(r.source_id, r.target_id) for r in new.collect()}
    assert edges == {(1, 2), (2, 3), (2, 4), (3, 4)}


def test_request_replay_rejects_whole_batch(spark):
    reqs = requests(spark, [("insert", 1, 1, 3, 0, None, None), ("insert", 1, 1, 3, 0, None, None)])
    decisions, new = changes.apply_transfer_requests(branching(spark), reqs)
    assert decision(decisions) == (False, "V2")
    assert {(r.source_id, r.target_id) for r in new.collect()} == {(1, 2), (2, 3), (2, 4), (3, 5)}


def test_delete_whole_test_and_vocabulary_guard(spark):
    t = branching(spark)
    decisions, after = changes.delete_tests(t, spark.createDataFrame([(1,)], "id long"))
    assert [(r.test_id, r.treatments, r.admitted) for r in decisions.collect()] == [(1, 6, True)]
    assert after.treatment.count() == 0 and after.transfer.count() == 0 and after.counts.count() == 0
    assert after.test.count() == 0
    with pytest.raises(changes.ChangeRefused):
        changes.delete_vocabulary(t, "moisture", spark.createDataFrame([("H2O",)], "name string"))
    kept = changes.delete_vocabulary(t, "moisture", spark.createDataFrame([("unused",)], "name string"))
    assert [r.name for r in kept.moisture.collect()] == ["H2O"]


def test_batches_of_different_tests_are_independent(spark):
    from trialdata import make_trials, treatment

    t = make_trials(
        spark,
        test=[(1, None, None), (2, None, None)],
        treatment=[treatment(1, 0), treatment(2, 7), treatment(3, 14), treatment(11, 0, test_id=2),
                   treatment(12, 7, test_id=2)],
        inventory=[(1, 1, 10), (1, 11, 10)],
        transfer=[(1, 1, 2, 5)],
    )
    reqs = requests(spark, [("insert", 1, 2, 3, 50, None, None), ("insert", 2, 11, 12, 4, None, None)])
    decisions, new = changes.guarded_transfer_insert(t, reqs)
    assert sorted((r.test_id, r.admitted, r.first_rule) for r in decisions.collect()) == [
        (1, False, "V10"), (2, True, None)]
    assert sorted((r.test_id, r.source_id, r.target_id) for r in new.collect()) == [(1, 1, 2), (2, 11, 12)]
