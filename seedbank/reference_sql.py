"""Reference SQL for DuckDB, by query name, stating what each job returns.

Each statement reads the delivered tables, registered as views under their
own names, and is used by the tests to check the Spark jobs.
"""

from seedbank.operators import analytics_sql, audits_sql, changes_sql, ledger_sql, lineage_sql
from seedbank.plans import snapshot_sql

REFERENCE_SQL = {
    "load_trials": snapshot_sql.LOAD_TRIALS_SQL,
    "seed_ledger": ledger_sql.SEED_LEDGER_SQL,
    "seed_flows": ledger_sql.SEED_FLOWS_SQL,
    "germination_totals": ledger_sql.GERMINATION_TOTALS_SQL,
    "seed_status": ledger_sql.SEED_STATUS_SQL,
    "seed_status_asof": ledger_sql.SEED_STATUS_ASOF_SQL,
    "seed_status_timeline": ledger_sql.SEED_STATUS_TIMELINE_SQL,
    "viability": ledger_sql.VIABILITY_SQL,
    "seed_status_compat": ledger_sql.SEED_STATUS_COMPAT_SQL,
    "germination_curve": analytics_sql.GERMINATION_CURVE_SQL,
    "germination_timing": analytics_sql.GERMINATION_TIMING_SQL,
    "test_summary": analytics_sql.TEST_SUMMARY_SQL,
    "control_baseline": analytics_sql.CONTROL_BASELINE_SQL,
    "viability_by_condition": analytics_sql.VIABILITY_BY_CONDITION_SQL,
    "overdrawn_periods": analytics_sql.OVERDRAWN_PERIODS_SQL,
    "lot_usage": analytics_sql.LOT_USAGE_SQL,
    "terminal_treatments": lineage_sql.TERMINAL_TREATMENTS_SQL,
    "lineage_paths": lineage_sql.LINEAGE_PATHS_SQL,
    "longest_method": lineage_sql.LONGEST_METHOD_SQL,
    "treatment_descendants": lineage_sql.TREATMENT_DESCENDANTS_SQL,
    "seed_provenance": lineage_sql.SEED_PROVENANCE_SQL,
    "audit_blank_text": audits_sql.AUDIT_BLANK_TEXT_SQL,
    "audit_non_negative": audits_sql.AUDIT_NON_NEGATIVE_SQL,
    "audit_control_transfers": audits_sql.AUDIT_CONTROL_TRANSFERS_SQL,
    "audit_same_test": audits_sql.AUDIT_SAME_TEST_SQL,
    "audit_unique_keys": audits_sql.AUDIT_UNIQUE_KEYS_SQL,
    "audit_not_null": audits_sql.AUDIT_NOT_NULL_SQL,
    "audit_foreign_keys": audits_sql.AUDIT_FOREIGN_KEYS_SQL,
    "audit_photoperiod": audits_sql.AUDIT_PHOTOPERIOD_SQL,
    "audit_chronology": audits_sql.AUDIT_CHRONOLOGY_SQL,
    "audit_overdraw": audits_sql.AUDIT_OVERDRAW_SQL,
    "audit_overcount": audits_sql.AUDIT_OVERCOUNT_SQL,
    "trial_audit_report": audits_sql.TRIAL_AUDIT_REPORT_SQL,
    "method_outcomes": lineage_sql.METHOD_OUTCOMES_SQL,
    "method_sequences": lineage_sql.METHOD_SEQUENCES_SQL,
    "transfer_cycles": lineage_sql.TRANSFER_CYCLES_SQL,
    "count_feed_merge": analytics_sql.COUNT_FEED_MERGE_SQL,
    "assign_identity": changes_sql.ASSIGN_IDENTITY_SQL,
    "cascade_rename": changes_sql.CASCADE_RENAME_SQL,
    "audit_transfer_removal": changes_sql.AUDIT_TRANSFER_REMOVAL_SQL,
    "guarded_transfer_delete": changes_sql.GUARDED_TRANSFER_DELETE_SQL,
    "guarded_transfer_insert": changes_sql.GUARDED_TRANSFER_INSERT_SQL,
    "cascade_delete": changes_sql.CASCADE_DELETE_SQL,
    "guarded_transfer_update": changes_sql.GUARDED_TRANSFER_UPDATE_SQL,
    "guarded_count_insert": changes_sql.GUARDED_COUNT_INSERT_SQL,
    "guarded_treatment_update": changes_sql.GUARDED_TREATMENT_UPDATE_SQL,
}
