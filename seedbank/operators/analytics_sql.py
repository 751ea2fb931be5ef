"""Reference SQL (DuckDB) for the germination analytics, used to test the Spark jobs."""

from seedbank.operators.ledger_sql import LEDGER_CTE, SEED_STATUS_TIMELINE_SQL, _status

_WITH_STATUS = LEDGER_CTE + ",\nstatus AS (" + _status("") + ")"
_WITH_VIABILITY = _WITH_STATUS + """,
viab AS (SELECT test_id, id, total, germinated,
                CASE WHEN total = 0 THEN NULL ELSE CAST(germinated AS DOUBLE) / total END AS viable
         FROM status WHERE germinated IS NOT NULL)"""

GERMINATION_CURVE_SQL = _WITH_STATUS + """
SELECT s.test_id, s.id, c.count_day,
       CAST(sum(c.germinated) OVER (PARTITION BY c.treatment_id ORDER BY c.count_day) AS BIGINT) AS cumulative,
       CASE WHEN s.total = 0 THEN NULL
            ELSE CAST(sum(c.germinated) OVER (PARTITION BY c.treatment_id ORDER BY c.count_day) AS DOUBLE) / s.total
       END AS fraction
FROM count_k c JOIN status s ON s.id = c.treatment_id"""

GERMINATION_TIMING_SQL = LEDGER_CTE + """,
cum AS (SELECT treatment_id, count_day, germinated,
               sum(germinated) OVER (PARTITION BY treatment_id ORDER BY count_day) AS c,
               sum(germinated) OVER (PARTITION BY treatment_id) AS f FROM count_k)
SELECT t.test_id, cum.treatment_id AS id,
       CAST(min(count_day) FILTER (WHERE germinated > 0) AS INTEGER) AS first_day,
       CAST(min(count_day) FILTER (WHERE 2 * c >= f) AS INTEGER) AS half_day,
       CAST(max(f) AS BIGINT) AS final
FROM cum JOIN treatment_k t ON t.id = cum.treatment_id
GROUP BY t.test_id, cum.treatment_id HAVING max(f) > 0"""

TEST_SUMMARY_SQL = LEDGER_CTE + """
SELECT k.id AS test_id,
  CAST((SELECT count(*) FROM treatment_k t WHERE t.test_id = k.id) AS BIGINT) AS treatments,
  CAST((SELECT count(*) FROM treatment_k t WHERE t.test_id = k.id AND t.control) AS BIGINT) AS controls,
  CAST(coalesce((SELECT sum(i.seed_number) FROM inventory_k i JOIN treatment_k t ON t.id = i.treatment_id
                 WHERE t.test_id = k.id), 0) AS BIGINT) AS stocked,
  CAST((SELECT count(*) FROM transfer_k x WHERE x.test_id = k.id) AS BIGINT) AS transfers,
  CAST(coalesce((SELECT sum(c.germinated) FROM count_k c JOIN treatment_k t ON t.id = c.treatment_id
                 WHERE t.test_id = k.id), 0) AS BIGINT) AS germinated,
  (SELECT max(start_day) FROM treatment_k t WHERE t.test_id = k.id) AS last_start,
  (SELECT max(c.count_day) FROM count_k c JOIN treatment_k t ON t.id = c.treatment_id WHERE t.test_id = k.id)
    AS last_count
FROM test_k k"""

CONTROL_BASELINE_SQL = _WITH_VIABILITY + """,
g AS (SELECT v.test_id,
        CAST(coalesce(sum(v.total) FILTER (WHERE t.control), 0) AS BIGINT) AS control_seeds,
        CAST(coalesce(sum(v.germinated) FILTER (WHERE t.control), 0) AS BIGINT) AS control_germinated,
        CAST(coalesce(sum(v.total) FILTER (WHERE NOT t.control), 0) AS BIGINT) AS treated_seeds,
        CAST(coalesce(sum(v.germinated) FILTER (WHERE NOT t.control), 0) AS BIGINT) AS treated_germinated
      FROM viab v JOIN treatment_k t ON t.id = v.id GROUP BY v.test_id)
SELECT test_id, control_seeds, control_germinated,
       CASE WHEN control_seeds = 0 THEN NULL ELSE CAST(control_germinated AS DOUBLE) / control_seeds END AS control_rate,
       treated_seeds, treated_germinated,
       CASE WHEN treated_seeds = 0 THEN NULL ELSE CAST(treated_germinated AS DOUBLE) / treated_seeds END AS treated_rate
FROM g"""

VIABILITY_BY_CONDITION_SQL = _WITH_VIABILITY + """
SELECT t.moisture, t.substrate, t.day_light, t.day_length, t.day_temp, t.night_temp, t.control,
       CAST(count(*) AS BIGINT) AS treatments, CAST(sum(v.total) AS BIGINT) AS seeds,
       CAST(sum(v.germinated) AS BIGINT) AS germinated,
       CASE WHEN sum(v.total) = 0 THEN NULL ELSE CAST(sum(v.germinated) AS DOUBLE) / sum(v.total) END AS pooled,
       avg(v.viable) AS mean_viable
FROM viab v JOIN treatment_k t ON t.id = v.id
GROUP BY t.moisture, t.substrate, t.day_light, t.day_length, t.day_temp, t.night_temp, t.control"""

OVERDRAWN_PERIODS_SQL = (
    "SELECT test_id, id, day AS from_day, next_day AS to_day, available FROM ("
    + SEED_STATUS_TIMELINE_SQL
    + ") WHERE available < 0"
)

LOT_USAGE_SQL = LEDGER_CTE + """
SELECT i.inventory_id, CAST(count(DISTINCT t.test_id) AS BIGINT) AS tests,
       CAST(count(DISTINCT i.treatment_id) AS BIGINT) AS treatments,
       CAST(coalesce(sum(i.seed_number), 0) AS BIGINT) AS seeds
FROM inventory_k i LEFT JOIN treatment_k t ON t.id = i.treatment_id GROUP BY i.inventory_id"""

COUNT_FEED_MERGE_SQL = LEDGER_CTE + """,
valid AS (
  SELECT * FROM count_feed WHERE treatment_id IN (SELECT id FROM treatment_k)
    AND germinated IS NOT NULL AND germinated >= 0 AND discarded IS NOT NULL),
latest AS (
  SELECT treatment_id, count_day, germinated, discarded FROM (
    SELECT *, row_number() OVER (PARTITION BY treatment_id, count_day ORDER BY received_at DESC, feed_id DESC) AS rn
    FROM valid) WHERE rn = 1)
SELECT treatment_id, count_day, germinated, discarded FROM count_k c
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.treatment_id = c.treatment_id AND l.count_day = c.count_day)
UNION ALL SELECT treatment_id, count_day, germinated, discarded FROM latest"""
