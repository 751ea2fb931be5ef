"""Reference SQL (DuckDB) for the ledger and balances, used to test the Spark jobs."""

from seedbank.plans.snapshot_sql import CLEAN_TRIALS_CTE

LEDGER_CTE = CLEAN_TRIALS_CTE + """,
ledger AS (
  SELECT t.test_id, t.id, t.start_day AS effective_day, 'stocked' AS kind, CAST(i.seed_number AS BIGINT) AS amount
  FROM inventory_k i JOIN treatment_k t ON t.id = i.treatment_id
  UNION ALL
  SELECT x.test_id, x.target_id, tt.start_day, 'moved_in', CAST(x.seed_number AS BIGINT)
  FROM transfer_k x JOIN treatment_k s ON s.id = x.source_id JOIN treatment_k tt ON tt.id = x.target_id
  UNION ALL
  SELECT x.test_id, x.source_id, greatest(s.start_day, tt.start_day), 'moved_out', CAST(x.seed_number AS BIGINT)
  FROM transfer_k x JOIN treatment_k s ON s.id = x.source_id JOIN treatment_k tt ON tt.id = x.target_id
  UNION ALL
  SELECT t.test_id, t.id, greatest(t.start_day, c.count_day), 'germinated', CAST(c.germinated AS BIGINT)
  FROM count_k c JOIN treatment_k t ON t.id = c.treatment_id
)"""


def _status(where: str) -> str:
    return f"""
SELECT test_id, id, total, germinated, total - coalesce(germinated, 0) AS available FROM (
  SELECT test_id, id,
    CAST(coalesce(sum(CASE WHEN kind IN ('stocked', 'moved_in') THEN amount
                           WHEN kind = 'moved_out' THEN -amount END), 0) AS BIGINT) AS total,
    CAST(sum(CASE WHEN kind = 'germinated' THEN amount END) AS BIGINT) AS germinated,
    count(*) FILTER (WHERE kind <> 'germinated') AS flows
  FROM ledger {where} GROUP BY test_id, id) WHERE flows > 0"""


SEED_LEDGER_SQL = LEDGER_CTE + "\nSELECT test_id, id, effective_day, kind, amount FROM ledger"

SEED_FLOWS_SQL = LEDGER_CTE + """
SELECT test_id, id, moved_in, stocked, moved_out, moved_in + stocked - moved_out AS total FROM (
  SELECT test_id, id,
    CAST(coalesce(sum(amount) FILTER (WHERE kind = 'moved_in'), 0) AS BIGINT) AS moved_in,
    CAST(coalesce(sum(amount) FILTER (WHERE kind = 'stocked'), 0) AS BIGINT) AS stocked,
    CAST(coalesce(sum(amount) FILTER (WHERE kind = 'moved_out'), 0) AS BIGINT) AS moved_out
  FROM ledger WHERE kind <> 'germinated' GROUP BY test_id, id)"""

GERMINATION_TOTALS_SQL = LEDGER_CTE + """
SELECT test_id, id, CAST(sum(amount) AS BIGINT) AS germinated FROM ledger WHERE kind = 'germinated' GROUP BY test_id, id"""

SEED_STATUS_SQL = LEDGER_CTE + _status("")

SEED_STATUS_ASOF_SQL = LEDGER_CTE + _status("WHERE effective_day <= 60")

SEED_STATUS_TIMELINE_SQL = LEDGER_CTE + """,
days AS (SELECT DISTINCT test_id, id, effective_day AS day FROM ledger),
status_on_day AS (
  SELECT d.test_id, d.id, d.day,
    CAST(coalesce(sum(CASE WHEN l.kind IN ('stocked', 'moved_in') THEN l.amount
                           WHEN l.kind = 'moved_out' THEN -l.amount END), 0) AS BIGINT) AS total,
    CAST(sum(CASE WHEN l.kind = 'germinated' THEN l.amount END) AS BIGINT) AS germinated,
    count(*) FILTER (WHERE l.kind <> 'germinated') AS flows
  FROM days d JOIN ledger l ON l.id = d.id AND l.effective_day <= d.day
  GROUP BY d.test_id, d.id, d.day)
SELECT test_id, id, day, CAST(lead(day) OVER (PARTITION BY id ORDER BY day) AS INTEGER) AS next_day,
       total, germinated, total - coalesce(germinated, 0) AS available
FROM status_on_day WHERE flows > 0"""

VIABILITY_SQL = LEDGER_CTE + """,
status AS (""" + _status("") + """)
SELECT test_id, id, total, germinated,
       CASE WHEN total = 0 THEN NULL ELSE CAST(germinated AS DOUBLE) / total END AS viable
FROM status WHERE germinated IS NOT NULL"""

SEED_STATUS_COMPAT_SQL = LEDGER_CTE + """,
sub AS (
  SELECT test_id, id,
    sum(amount) FILTER (WHERE kind = 'moved_in') AS i, sum(amount) FILTER (WHERE kind = 'stocked') AS s,
    sum(amount) FILTER (WHERE kind = 'moved_out') AS o, sum(amount) FILTER (WHERE kind = 'germinated') AS g,
    count(*) FILTER (WHERE kind <> 'germinated') AS flows
  FROM ledger GROUP BY test_id, id),
tot AS (
  SELECT test_id, id, CAST(CASE WHEN i IS NOT NULL AND s IS NOT NULL AND i = s THEN s - coalesce(o, 0)
                                ELSE coalesce(i, 0) + coalesce(s, 0) - coalesce(o, 0) END AS INTEGER) AS total,
         CAST(g AS INTEGER) AS germinated
  FROM sub WHERE flows > 0)
SELECT test_id, id, total, germinated, CAST(total - coalesce(germinated, 0) AS INTEGER) AS available FROM tot"""
