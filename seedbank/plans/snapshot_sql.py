"""Reference SQL (DuckDB) for the clean snapshot, used to test the Spark jobs.

``CLEAN_TRIALS_CTE`` states the cleaning rules over the delivered tables and
defines one ``*_k`` relation per kept table; other reference statements start
from it.
"""

CLEAN_TRIALS_CTE = """
WITH
test_d AS (SELECT id, description, start_date, count(*) AS copies FROM germ_test GROUP BY ALL),
test_r AS (SELECT *, CASE
    WHEN id IS NULL THEN 'V1'
    WHEN length(trim(description, ' ')) = 0 THEN 'V5'
    WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'V2' END AS rule FROM test_d),
test_k AS (SELECT id, description, start_date FROM test_r WHERE rule IS NULL),
moisture_d AS (SELECT name, description, count(*) AS copies FROM germ_moisture GROUP BY ALL),
moisture_r AS (SELECT *, CASE WHEN name IS NULL THEN 'V1' WHEN length(trim(description, ' ')) = 0 THEN 'V5'
    WHEN count(*) OVER (PARTITION BY name) > 1 THEN 'V2' END AS rule FROM moisture_d),
moisture_k AS (SELECT name, description FROM moisture_r WHERE rule IS NULL),
substrate_d AS (SELECT name, description, count(*) AS copies FROM germ_substrate GROUP BY ALL),
substrate_r AS (SELECT *, CASE WHEN name IS NULL THEN 'V1' WHEN length(trim(description, ' ')) = 0 THEN 'V5'
    WHEN count(*) OVER (PARTITION BY name) > 1 THEN 'V2' END AS rule FROM substrate_d),
substrate_k AS (SELECT name, description FROM substrate_r WHERE rule IS NULL),
light_d AS (SELECT name, description, count(*) AS copies FROM germ_light GROUP BY ALL),
light_r AS (SELECT *, CASE WHEN name IS NULL THEN 'V1' WHEN length(trim(description, ' ')) = 0 THEN 'V5'
    WHEN count(*) OVER (PARTITION BY name) > 1 THEN 'V2' END AS rule FROM light_d),
light_k AS (SELECT name, description FROM light_r WHERE rule IS NULL),
treatment_d AS (SELECT id, test_id, control, start_day, moisture, substrate, day_length, day_light, day_temp,
    night_temp, description, count(*) AS copies FROM germ_treatment GROUP BY ALL),
treatment_r AS (SELECT *, CASE
    WHEN id IS NULL OR test_id IS NULL OR control IS NULL OR start_day IS NULL OR moisture IS NULL
      OR substrate IS NULL OR day_length IS NULL OR day_light IS NULL OR day_temp IS NULL THEN 'V1'
    WHEN length(trim(description, ' ')) = 0 THEN 'V5'
    WHEN start_day < 0 THEN 'V6'
    WHEN NOT ((day_length = 24 AND night_temp IS NULL) OR (day_length BETWEEN 1 AND 23 AND night_temp IS NOT NULL))
      THEN 'V7'
    WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'V2'
    WHEN test_id NOT IN (SELECT id FROM test_k) OR moisture NOT IN (SELECT name FROM moisture_k)
      OR substrate NOT IN (SELECT name FROM substrate_k) OR day_light NOT IN (SELECT name FROM light_k) THEN 'V3'
    END AS rule FROM treatment_d),
treatment_k AS (SELECT id, test_id, control, start_day, moisture, substrate, day_length, day_light, day_temp,
    night_temp, description FROM treatment_r WHERE rule IS NULL),
inventory_d AS (SELECT inventory_id, treatment_id, seed_number, count(*) AS copies FROM germ_inventory GROUP BY ALL),
inventory_r AS (SELECT *, CASE
    WHEN inventory_id IS NULL OR treatment_id IS NULL OR seed_number IS NULL THEN 'V1'
    WHEN seed_number < 0 THEN 'V6'
    WHEN count(*) OVER (PARTITION BY inventory_id, treatment_id) > 1 THEN 'V2'
    WHEN treatment_id NOT IN (SELECT id FROM treatment_k) THEN 'V3' END AS rule FROM inventory_d),
inventory_k AS (SELECT inventory_id, treatment_id, seed_number FROM inventory_r WHERE rule IS NULL),
count_d AS (SELECT treatment_id, count_day, germinated, discarded, count(*) AS copies FROM germ_count GROUP BY ALL),
count_r AS (SELECT *, CASE
    WHEN treatment_id IS NULL OR count_day IS NULL OR germinated IS NULL OR discarded IS NULL THEN 'V1'
    WHEN germinated < 0 THEN 'V6'
    WHEN count(*) OVER (PARTITION BY treatment_id, count_day) > 1 THEN 'V2'
    WHEN treatment_id NOT IN (SELECT id FROM treatment_k) THEN 'V3' END AS rule FROM count_d),
count_k AS (SELECT treatment_id, count_day, germinated, discarded FROM count_r WHERE rule IS NULL),
transfer_d AS (SELECT test_id, source_id, target_id, seed_number, count(*) AS copies FROM germ_transfer GROUP BY ALL),
transfer_r AS (SELECT *, CASE
    WHEN test_id IS NULL OR source_id IS NULL OR target_id IS NULL OR seed_number IS NULL THEN 'V1'
    WHEN seed_number < 0 THEN 'V6'
    WHEN count(*) OVER (PARTITION BY source_id, target_id) > 1 THEN 'V2'
    WHEN NOT EXISTS (SELECT 1 FROM treatment_k k WHERE k.id = transfer_d.source_id AND k.test_id = transfer_d.test_id)
      OR NOT EXISTS (SELECT 1 FROM treatment_k k WHERE k.id = transfer_d.target_id AND k.test_id = transfer_d.test_id)
      THEN 'V4' END AS rule FROM transfer_d),
transfer_k AS (SELECT test_id, source_id, target_id, seed_number FROM transfer_r WHERE rule IS NULL)
"""

LOAD_TRIALS_SQL = CLEAN_TRIALS_CTE + """
SELECT table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE rule IS NULL) AS BIGINT) AS rows_kept,
       CAST(sum(copies - 1) AS BIGINT) AS rows_repeated, CAST(count(*) FILTER (WHERE rule IS NOT NULL) AS BIGINT) AS rows_quarantined
FROM (
  SELECT 'germ_test' AS table_name, copies, rule FROM test_r
  UNION ALL SELECT 'germ_moisture', copies, rule FROM moisture_r
  UNION ALL SELECT 'germ_substrate', copies, rule FROM substrate_r
  UNION ALL SELECT 'germ_light', copies, rule FROM light_r
  UNION ALL SELECT 'germ_treatment', copies, rule FROM treatment_r
  UNION ALL SELECT 'germ_inventory', copies, rule FROM inventory_r
  UNION ALL SELECT 'germ_transfer', copies, rule FROM transfer_r
  UNION ALL SELECT 'germ_count', copies, rule FROM count_r
) GROUP BY table_name
"""
