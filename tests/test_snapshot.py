"""The snapshot load accounts for every delivered row, and the quarantine report lists the rows set aside."""

import json

from seedbank.plans import trial_jobs
from seedbank.sources.trials import read_table
from seedbank.trials import TRIAL_TABLES
from conftest import data_dir


def test_every_row_is_kept_repeated_or_quarantined(spark):
    source = data_dir("odd")
    stats = {r.table_name: r for r in trial_jobs.load_trials(spark, source).collect()}
    for name in TRIAL_TABLES:
        s = stats[name]
        assert s.rows_read == read_table(spark, source, name).count()
        assert s.rows_read == s.rows_kept + s.rows_repeated + s.rows_quarantined
    report = trial_jobs.trial_quarantine(spark, source).collect()
    per_table = {}
    for r in report:
        per_table[r.table_name] = per_table.get(r.table_name, 0) + 1
        assert r.rule in {"V1", "V2", "V3", "V4", "V5", "V6", "V7"}
        assert isinstance(json.loads(r.row), dict)
    assert per_table == {n: s.rows_quarantined for n, s in stats.items() if s.rows_quarantined}


def test_snapshot_satisfies_the_rules(spark):
    source = data_dir("odd")
    t = trial_jobs.trial_snapshot(spark, source)
    from seedbank.operators import audits

    # A clean snapshot breaks none of the row, key and reference rules.
    for audit in (audits.audit_not_null_all, audits.audit_unique_keys, audits.audit_foreign_keys,
                  audits.audit_same_test, audits.audit_blank_text, audits.audit_non_negative,
                  audits.audit_photoperiod):
        assert audit(t).count() == 0, audit.__name__
