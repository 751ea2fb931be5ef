"""Audits find planted faults, pass edge cases the rules allow, and report clean data as clean."""

import random

from seedbank.operators import audits, ledger
from trialdata import branching, make_trials, treatment


def keys(df):
    return sorted((r.rule, r.table_name, r.row_key, r.detail) for r in df.collect())


def test_blank_text(spark):
    tests = [(1, None, None), (2, "", None), (3, "  ", None), (4, "\t", None), (5, "x", None)]
    t = make_trials(spark, test=tests)
    assert keys(audits.audit_blank_text(t)) == [("V5", "germ_test", "2", "description"),
                                                ("V5", "germ_test", "3", "description")]


def test_photoperiod(spark):
    cases = [(24, None), (23, 5), (24, 5), (12, None), (0, 5), (25, None)]
    rows = [(i, 1, False, 0, "H2O", "paper", dl, "cool white", 20, nt, None) for i, (dl, nt) in enumerate(cases, 1)]
    rows.append((7, 1, False, 0, "H2O", "paper", None, "cool white", 20, None, None))
    t = make_trials(spark, treatment=rows)
    assert [r.row_key for r in audits.audit_photoperiod(t).orderBy("row_key").collect()] == ["3", "4", "5", "6"]


def test_clean_trial_has_no_findings(spark):
    t = branching(spark)
    report = audits.trial_audit_report(t, t)
    # The branching trial is valid data.
    assert report.collect() == []


def test_planted_faults(spark):
    tr = [treatment(1, 10, day_length=24), treatment(2, 11), treatment(3, 5), treatment(4, 12, control=True),
          treatment(5, 12, test_id=2), treatment(5, 13)]
    t = make_trials(
        spark,
        test=[(1, None, None)],
        moisture=[("H2O", None)],
        substrate=[("paper", None)],
        light=[("cool white", None)],
        treatment=tr + [(6, 1, False, 0, None, "paper", 24, "warm", 20, None, None)],
        inventory=[(1, 1, 5), (1, 9, 1), (2, 2, -1)],
        transfer=[(1, 1, 2, 5), (1, 2, 3, 1), (1, 2, 4, 1), (2, 1, 2, 0)],
        count=[(1, 11, 1, 0), (1, 11, 1, 0)],
    )
    assert keys(audits.audit_not_null_all(t)) == [("V1", "germ_treatment", "6", "moisture")]
    assert ("V2", "germ_treatment", "5", "2") in keys(audits.audit_unique_keys(t))
    assert ("V2", "germ_transfer", "1|2", "2") in keys(audits.audit_unique_keys(t))
    assert ("V2", "germ_count", "1|11", "2") in keys(audits.audit_unique_keys(t))
    fk = keys(audits.audit_foreign_keys(t))
    assert ("V3", "germ_treatment", "6", "day_light") in fk
    assert ("V3", "germ_inventory", "1|9", "treatment_id") in fk
    assert ("V3", "germ_treatment", "5", "test_id") in fk
    assert keys(audits.audit_same_test(t)) == [("V4", "germ_transfer", "1|2", "source_id"),
                                               ("V4", "germ_transfer", "1|2", "target_id")]
    assert keys(audits.audit_non_negative(t)) == [("V6", "germ_inventory", "2|2", "seed_number")]
    assert keys(audits.audit_control_transfers(t)) == [("V8", "germ_transfer", "2|4", "target_id")]
    assert [r.row_key for r in audits.audit_chronology(t).collect()] == ["2|3"]


def test_overdraw_and_overcount(spark):
    t = branching(spark, count=[(1, 11, 4, 0), (1, 12, 2, 0), (3, 13, 1, 0)])
    assert keys(audits.audit_overdraw(ledger.seed_status(t))) == [("V10", "germ_treatment", "1", "-1")]
    assert [r.row_key for r in audits.audit_overcount(t).orderBy("row_key").collect()] == ["1|12", "3|13"]


def test_transfer_removal(spark):
    t = branching(spark)
    req = spark.createDataFrame([(1, 1, 1, 2), (2, 1, 3, 5), (3, 1, 9, 9), (4, 2, 1, 2)],
                                "request_id long, test_id long, source_id long, target_id long")
    assert [r.row_key for r in audits.audit_transfer_removal(t, req).collect()] == ["1"]


def test_counts_on_overdrawn_days_match_python(spark):
    """Ranges of all lengths, some without an end and some before day 0, against counts on every day around them."""
    rng = random.Random(3)
    ranges = []
    for test in range(1, 9):
        for _ in range(3):
            day = rng.randrange(-40, 300)
            ranges.append((test, 10 * test, day, rng.choice([None, day + 1, day + rng.randrange(1, 200)]), rng.choice([-1, -1, 2])))
    timeline = spark.createDataFrame(ranges, "test_id long, id long, day int, next_day int, available long")
    counts = [(10 * test, day) for test in range(1, 9) for day in range(-50, 520, 3)]
    treatments = spark.createDataFrame([(10 * test, test) for test in range(1, 9)], "id long, test_id long")
    found = audits.counts_on_overdrawn_days(spark.createDataFrame(counts, "treatment_id long, count_day int"), treatments, timeline)
    want = [
        (tid, day) for tid, day in counts
        if any(tid == i and a < 0 and start <= day and (end is None or day < end) for _, i, start, end, a in ranges)
    ]
    assert sorted((r.treatment_id, r.count_day) for r in found.collect()) == sorted(want)
