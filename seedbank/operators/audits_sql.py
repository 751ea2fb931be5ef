"""Reference SQL (DuckDB) for the audits, used to test the Spark jobs."""

from seedbank.operators.ledger_sql import LEDGER_CTE, SEED_STATUS_TIMELINE_SQL, _status

AUDIT_BLANK_TEXT_SQL = """
SELECT DISTINCT 'V5' AS rule, table_name, row_key, 'description' AS detail FROM (
  SELECT 'germ_test' AS table_name, coalesce(CAST(id AS VARCHAR), 'null') AS row_key, description FROM germ_test
  UNION ALL SELECT 'germ_moisture', coalesce(name, 'null'), description FROM germ_moisture
  UNION ALL SELECT 'germ_substrate', coalesce(name, 'null'), description FROM germ_substrate
  UNION ALL SELECT 'germ_light', coalesce(name, 'null'), description FROM germ_light
  UNION ALL SELECT 'germ_treatment', coalesce(CAST(id AS VARCHAR), 'null'), description FROM germ_treatment)
WHERE length(trim(description, ' ')) = 0"""

AUDIT_NON_NEGATIVE_SQL = """
SELECT DISTINCT 'V6' AS rule, table_name, row_key, detail FROM (
  SELECT 'germ_treatment' AS table_name, coalesce(CAST(id AS VARCHAR), 'null') AS row_key, 'start_day' AS detail
  FROM germ_treatment WHERE start_day < 0
  UNION ALL SELECT 'germ_inventory', coalesce(CAST(inventory_id AS VARCHAR), 'null') || '|' ||
    coalesce(CAST(treatment_id AS VARCHAR), 'null'), 'seed_number' FROM germ_inventory WHERE seed_number < 0
  UNION ALL SELECT 'germ_transfer', coalesce(CAST(source_id AS VARCHAR), 'null') || '|' ||
    coalesce(CAST(target_id AS VARCHAR), 'null'), 'seed_number' FROM germ_transfer WHERE seed_number < 0
  UNION ALL SELECT 'germ_count', coalesce(CAST(treatment_id AS VARCHAR), 'null') || '|' ||
    coalesce(CAST(count_day AS VARCHAR), 'null'), 'germinated' FROM germ_count WHERE germinated < 0)"""

AUDIT_CONTROL_TRANSFERS_SQL = """
SELECT DISTINCT 'V8' AS rule, 'germ_transfer' AS table_name,
  coalesce(CAST(x.source_id AS VARCHAR), 'null') || '|' || coalesce(CAST(x.target_id AS VARCHAR), 'null') AS row_key,
  e.detail
FROM germ_transfer x, (SELECT 'source_id' AS detail UNION ALL SELECT 'target_id') e
WHERE (CASE WHEN e.detail = 'source_id' THEN x.source_id ELSE x.target_id END)
      IN (SELECT id FROM germ_treatment WHERE control)"""

AUDIT_SAME_TEST_SQL = """
SELECT DISTINCT 'V4' AS rule, 'germ_transfer' AS table_name,
  CAST(x.source_id AS VARCHAR) || '|' || CAST(x.target_id AS VARCHAR) AS row_key, e.detail
FROM germ_transfer x, (SELECT 'source_id' AS detail UNION ALL SELECT 'target_id') e
WHERE x.test_id IS NOT NULL AND x.source_id IS NOT NULL AND x.target_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM germ_treatment t WHERE t.test_id = x.test_id
                  AND t.id = CASE WHEN e.detail = 'source_id' THEN x.source_id ELSE x.target_id END)"""

AUDIT_UNIQUE_KEYS_SQL = """
SELECT 'V2' AS rule, table_name, row_key, CAST(n AS VARCHAR) AS detail FROM (
  SELECT 'germ_test' AS table_name, CAST(id AS VARCHAR) AS row_key, count(*) AS n FROM germ_test
    WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'germ_moisture', name, count(*) FROM germ_moisture WHERE name IS NOT NULL GROUP BY name
  UNION ALL SELECT 'germ_substrate', name, count(*) FROM germ_substrate WHERE name IS NOT NULL GROUP BY name
  UNION ALL SELECT 'germ_light', name, count(*) FROM germ_light WHERE name IS NOT NULL GROUP BY name
  UNION ALL SELECT 'germ_treatment', CAST(id AS VARCHAR), count(*) FROM germ_treatment WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'germ_inventory', CAST(inventory_id AS VARCHAR) || '|' || CAST(treatment_id AS VARCHAR), count(*)
    FROM germ_inventory WHERE inventory_id IS NOT NULL AND treatment_id IS NOT NULL GROUP BY inventory_id, treatment_id
  UNION ALL SELECT 'germ_transfer', CAST(source_id AS VARCHAR) || '|' || CAST(target_id AS VARCHAR), count(*)
    FROM germ_transfer WHERE source_id IS NOT NULL AND target_id IS NOT NULL GROUP BY source_id, target_id
  UNION ALL SELECT 'germ_count', CAST(treatment_id AS VARCHAR) || '|' || CAST(count_day AS VARCHAR), count(*)
    FROM germ_count WHERE treatment_id IS NOT NULL AND count_day IS NOT NULL GROUP BY treatment_id, count_day)
WHERE n > 1"""

AUDIT_NOT_NULL_SQL = """
SELECT DISTINCT 'V1' AS rule, table_name, row_key, detail FROM (
  SELECT 'germ_test' AS table_name, coalesce(CAST(id AS VARCHAR), 'null') AS row_key, 'id' AS detail
  FROM germ_test WHERE id IS NULL
  UNION ALL SELECT t, coalesce(name, 'null'), 'name' FROM (
    SELECT 'germ_moisture' AS t, name FROM germ_moisture UNION ALL SELECT 'germ_substrate', name FROM germ_substrate
    UNION ALL SELECT 'germ_light', name FROM germ_light) WHERE name IS NULL
  UNION ALL SELECT 'germ_treatment', coalesce(CAST(id AS VARCHAR), 'null'), c.col FROM germ_treatment,
    (VALUES ('id'), ('test_id'), ('control'), ('start_day'), ('moisture'), ('substrate'), ('day_length'),
            ('day_light'), ('day_temp')) c(col)
    WHERE CASE c.col WHEN 'id' THEN id IS NULL WHEN 'test_id' THEN test_id IS NULL WHEN 'control' THEN control IS NULL
      WHEN 'start_day' THEN start_day IS NULL WHEN 'moisture' THEN moisture IS NULL WHEN 'substrate' THEN substrate IS NULL
      WHEN 'day_length' THEN day_length IS NULL WHEN 'day_light' THEN day_light IS NULL ELSE day_temp IS NULL END
  UNION ALL SELECT 'germ_inventory', coalesce(CAST(inventory_id AS VARCHAR), 'null') || '|' ||
      coalesce(CAST(treatment_id AS VARCHAR), 'null'), c.col FROM germ_inventory,
    (VALUES ('inventory_id'), ('treatment_id'), ('seed_number')) c(col)
    WHERE CASE c.col WHEN 'inventory_id' THEN inventory_id IS NULL WHEN 'treatment_id' THEN treatment_id IS NULL
      ELSE seed_number IS NULL END
  UNION ALL SELECT 'germ_transfer', coalesce(CAST(source_id AS VARCHAR), 'null') || '|' ||
      coalesce(CAST(target_id AS VARCHAR), 'null'), c.col FROM germ_transfer,
    (VALUES ('test_id'), ('source_id'), ('target_id'), ('seed_number')) c(col)
    WHERE CASE c.col WHEN 'test_id' THEN test_id IS NULL WHEN 'source_id' THEN source_id IS NULL
      WHEN 'target_id' THEN target_id IS NULL ELSE seed_number IS NULL END
  UNION ALL SELECT 'germ_count', coalesce(CAST(treatment_id AS VARCHAR), 'null') || '|' ||
      coalesce(CAST(count_day AS VARCHAR), 'null'), c.col FROM germ_count,
    (VALUES ('treatment_id'), ('count_day'), ('germinated'), ('discarded')) c(col)
    WHERE CASE c.col WHEN 'treatment_id' THEN treatment_id IS NULL WHEN 'count_day' THEN count_day IS NULL
      WHEN 'germinated' THEN germinated IS NULL ELSE discarded IS NULL END)"""

AUDIT_FOREIGN_KEYS_SQL = """
SELECT DISTINCT 'V3' AS rule, table_name, row_key, detail FROM (
  SELECT 'germ_treatment' AS table_name, coalesce(CAST(id AS VARCHAR), 'null') AS row_key, 'test_id' AS detail
  FROM germ_treatment WHERE test_id IS NOT NULL AND test_id NOT IN (SELECT id FROM germ_test WHERE id IS NOT NULL)
  UNION ALL SELECT 'germ_treatment', coalesce(CAST(id AS VARCHAR), 'null'), 'moisture' FROM germ_treatment
    WHERE moisture IS NOT NULL AND moisture NOT IN (SELECT name FROM germ_moisture WHERE name IS NOT NULL)
  UNION ALL SELECT 'germ_treatment', coalesce(CAST(id AS VARCHAR), 'null'), 'substrate' FROM germ_treatment
    WHERE substrate IS NOT NULL AND substrate NOT IN (SELECT name FROM germ_substrate WHERE name IS NOT NULL)
  UNION ALL SELECT 'germ_treatment', coalesce(CAST(id AS VARCHAR), 'null'), 'day_light' FROM germ_treatment
    WHERE day_light IS NOT NULL AND day_light NOT IN (SELECT name FROM germ_light WHERE name IS NOT NULL)
  UNION ALL SELECT 'germ_inventory', coalesce(CAST(inventory_id AS VARCHAR), 'null') || '|' ||
      CAST(treatment_id AS VARCHAR), 'treatment_id' FROM germ_inventory
    WHERE treatment_id IS NOT NULL AND treatment_id NOT IN (SELECT id FROM germ_treatment WHERE id IS NOT NULL)
  UNION ALL SELECT 'germ_count', CAST(treatment_id AS VARCHAR) || '|' ||
      coalesce(CAST(count_day AS VARCHAR), 'null'), 'treatment_id' FROM germ_count
    WHERE treatment_id IS NOT NULL AND treatment_id NOT IN (SELECT id FROM germ_treatment WHERE id IS NOT NULL))"""

AUDIT_PHOTOPERIOD_SQL = """
SELECT 'V7' AS rule, 'germ_treatment' AS table_name, coalesce(CAST(id AS VARCHAR), 'null') AS row_key,
       min('day_length=' || CAST(day_length AS VARCHAR) || ' night_temp=' || coalesce(CAST(night_temp AS VARCHAR), 'null'))
         AS detail
FROM germ_treatment
WHERE NOT coalesce((day_length = 24 AND night_temp IS NULL) OR (day_length BETWEEN 1 AND 23 AND night_temp IS NOT NULL), true)
GROUP BY 1, 2, 3"""

AUDIT_CHRONOLOGY_SQL = """
SELECT 'V9' AS rule, 'germ_transfer' AS table_name, CAST(x.source_id AS VARCHAR) || '|' || CAST(x.target_id AS VARCHAR) AS row_key,
       'source starts day ' || CAST(max(s.start_day) AS VARCHAR) || ', target day ' || CAST(min(t.start_day) AS VARCHAR) AS detail
FROM (SELECT DISTINCT source_id, target_id FROM germ_transfer) x
JOIN germ_treatment s ON s.id = x.source_id JOIN germ_treatment t ON t.id = x.target_id
WHERE s.start_day >= t.start_day
GROUP BY x.source_id, x.target_id"""

AUDIT_OVERDRAW_SQL = LEDGER_CTE + """,
status AS (""" + _status("") + """)
SELECT 'V10' AS rule, 'germ_treatment' AS table_name, CAST(id AS VARCHAR) AS row_key, CAST(available AS VARCHAR) AS detail
FROM status WHERE available < 0"""

AUDIT_OVERCOUNT_SQL = (
    "SELECT DISTINCT 'V11' AS rule, 'germ_count' AS table_name, "
    "CAST(c.treatment_id AS VARCHAR) || '|' || CAST(c.count_day AS VARCHAR) AS row_key, "
    "'a treatment of the test is overdrawn on this day' AS detail FROM ("
    + SEED_STATUS_TIMELINE_SQL
    + ") tl JOIN ("
    + LEDGER_CTE
    + " SELECT c.treatment_id, c.count_day, t.test_id FROM count_k c JOIN treatment_k t ON t.id = c.treatment_id"
    + ") c ON c.test_id = tl.test_id AND c.count_day >= tl.day AND (tl.next_day IS NULL OR c.count_day < tl.next_day)"
    + " WHERE tl.available < 0"
)

TRIAL_AUDIT_REPORT_SQL = " UNION ".join(
    f"SELECT * FROM ({q})"
    for q in (
        AUDIT_NOT_NULL_SQL, AUDIT_UNIQUE_KEYS_SQL, AUDIT_FOREIGN_KEYS_SQL, AUDIT_SAME_TEST_SQL, AUDIT_BLANK_TEXT_SQL,
        AUDIT_NON_NEGATIVE_SQL, AUDIT_PHOTOPERIOD_SQL, AUDIT_CONTROL_TRANSFERS_SQL, AUDIT_CHRONOLOGY_SQL,
        AUDIT_OVERDRAW_SQL, AUDIT_OVERCOUNT_SQL,
    )
)
