"""Reference SQL (DuckDB) for change jobs that SQL can state directly, used to test the Spark jobs."""

from seedbank.operators.ledger_sql import LEDGER_CTE
from seedbank.plans.snapshot_sql import CLEAN_TRIALS_CTE

ASSIGN_IDENTITY_SQL = CLEAN_TRIALS_CTE + """
SELECT id AS original_id,
       (SELECT max(id) FROM treatment_k) + row_number() OVER (ORDER BY test_id, start_day, id) AS new_id
FROM treatment_k WHERE test_id % 10 = 0"""

CASCADE_RENAME_SQL = CLEAN_TRIALS_CTE + """,
refused AS (
  SELECT (EXISTS (SELECT 1 FROM moisture_k WHERE name = 'water (deionized)')
          OR EXISTS (SELECT 1 FROM light_k WHERE name = 'LED, white')) AS r)
SELECT id,
       CASE WHEN moisture = 'deionized water' AND NOT (SELECT r FROM refused) THEN 'water (deionized)' ELSE moisture END
         AS moisture,
       substrate,
       CASE WHEN day_light = 'white LED' AND NOT (SELECT r FROM refused) THEN 'LED, white' ELSE day_light END
         AS day_light
FROM treatment_k"""

AUDIT_TRANSFER_REMOVAL_SQL = CLEAN_TRIALS_CTE + """,
dels AS (
  SELECT request_id, test_id, source_id, target_id FROM transfer_request WHERE lower(trim(op, ' ')) = 'delete'),
bookings AS (
  SELECT t.test_id, t.id, CAST(i.seed_number AS BIGINT) AS flow, 0 AS germ, 1 AS is_flow,
         NULL::BIGINT AS s, NULL::BIGINT AS e
  FROM inventory_k i JOIN treatment_k t ON t.id = i.treatment_id
  UNION ALL SELECT x.test_id, x.target_id, x.seed_number, 0, 1, x.source_id, x.target_id FROM transfer_k x
  UNION ALL SELECT x.test_id, x.source_id, -x.seed_number, 0, 1, x.source_id, x.target_id FROM transfer_k x
  UNION ALL SELECT t.test_id, t.id, 0, c.germinated, 0, NULL, NULL
  FROM count_k c JOIN treatment_k t ON t.id = c.treatment_id),
after AS (
  SELECT d.request_id, b.id, sum(b.flow) - sum(b.germ) AS available, sum(b.is_flow) AS flows
  FROM dels d JOIN bookings b ON b.test_id = d.test_id
  WHERE b.s IS NULL OR NOT (b.s = d.source_id AND b.e = d.target_id)
  GROUP BY d.request_id, b.id)
SELECT DISTINCT 'V12' AS rule, 'transfer_request' AS table_name, CAST(request_id AS VARCHAR) AS row_key,
       'deleting this transfer leaves a treatment of the test overdrawn' AS detail
FROM after WHERE flows > 0 AND available < 0"""

_BATCH_BOOKINGS = """,
bookings AS (
  SELECT t.test_id, t.id, CAST(i.seed_number AS BIGINT) AS flow, 0 AS germ, 1 AS is_flow
  FROM inventory_k i JOIN treatment_k t ON t.id = i.treatment_id
  UNION ALL SELECT test_id, target_id, seed_number, 0, 1 FROM edges_after
  UNION ALL SELECT test_id, source_id, -seed_number, 0, 1 FROM edges_after
  UNION ALL SELECT t.test_id, t.id, 0, c.germinated, 0 FROM count_k c JOIN treatment_k t ON t.id = c.treatment_id),
negative AS (
  SELECT DISTINCT test_id FROM (
    SELECT test_id, id, sum(flow) - sum(germ) AS available, sum(is_flow) AS flows FROM bookings GROUP BY test_id, id)
  WHERE flows > 0 AND available < 0)"""

GUARDED_TRANSFER_DELETE_SQL = CLEAN_TRIALS_CTE + """,
dels AS (SELECT test_id, source_id, target_id FROM transfer_request WHERE lower(trim(op, ' ')) = 'delete'),
edges_after AS (
  SELECT * FROM transfer_k x
  WHERE NOT EXISTS (SELECT 1 FROM dels d WHERE d.test_id = x.test_id AND d.source_id = x.source_id
                    AND d.target_id = x.target_id))""" + _BATCH_BOOKINGS + """,
missing AS (
  SELECT DISTINCT d.test_id FROM dels d
  WHERE NOT EXISTS (SELECT 1 FROM transfer_k x WHERE x.test_id = d.test_id AND x.source_id = d.source_id
                    AND x.target_id = d.target_id))
SELECT test_id, CAST(count(*) AS BIGINT) AS requests,
       test_id NOT IN (SELECT test_id FROM missing) AND test_id NOT IN (SELECT test_id FROM negative) AS admitted,
       CASE WHEN test_id IN (SELECT test_id FROM missing) THEN 'missing'
            WHEN test_id IN (SELECT test_id FROM negative) THEN 'V12' END AS first_rule
FROM dels GROUP BY test_id"""

GUARDED_TRANSFER_INSERT_SQL = CLEAN_TRIALS_CTE + """,
ins AS (
  SELECT test_id, source_id, target_id, CAST(coalesce(seed_number, 0) AS INTEGER) AS seed_number
  FROM transfer_request WHERE lower(trim(op, ' ')) = 'insert'),
edges_after AS (SELECT test_id, source_id, target_id, seed_number FROM transfer_k
                UNION ALL SELECT test_id, source_id, target_id, seed_number FROM ins)""" + _BATCH_BOOKINGS + """,
fails AS (
  SELECT test_id, 1 AS pos, 'V6' AS rule FROM ins WHERE seed_number < 0
  UNION ALL SELECT i.test_id, 2, 'V2' FROM ins i
    WHERE EXISTS (SELECT 1 FROM transfer_k x WHERE x.source_id = i.source_id AND x.target_id = i.target_id)
  UNION ALL SELECT test_id, 2, 'V2' FROM ins GROUP BY test_id, source_id, target_id HAVING count(*) > 1
  UNION ALL SELECT i.test_id, 3, 'V4' FROM ins i
    WHERE NOT EXISTS (SELECT 1 FROM treatment_k t WHERE t.id = i.source_id AND t.test_id = i.test_id)
       OR NOT EXISTS (SELECT 1 FROM treatment_k t WHERE t.id = i.target_id AND t.test_id = i.test_id)
  UNION ALL SELECT i.test_id, 4, 'V8' FROM ins i
    WHERE EXISTS (SELECT 1 FROM treatment_k t WHERE t.control AND t.id IN (i.source_id, i.target_id))
  UNION ALL SELECT test_id, 5, 'V10' FROM negative
  UNION ALL SELECT i.test_id, 6, 'V9' FROM ins i JOIN treatment_k s ON s.id = i.source_id
    JOIN treatment_k e ON e.id = i.target_id WHERE s.start_day >= e.start_day),
first AS (SELECT test_id, arg_min(rule, pos) AS rule FROM fails GROUP BY test_id)
SELECT i.test_id, CAST(count(*) AS BIGINT) AS requests, max(f.rule) IS NULL AS admitted, max(f.rule) AS first_rule
FROM ins i LEFT JOIN first f ON f.test_id = i.test_id GROUP BY i.test_id"""

CASCADE_DELETE_SQL = CLEAN_TRIALS_CTE + """,
doomed AS (SELECT id, test_id FROM treatment_k WHERE id % 53 = 0),
gone AS (
  SELECT DISTINCT x.test_id, x.source_id, x.target_id FROM transfer_k x
  WHERE x.source_id IN (SELECT id FROM doomed) OR x.target_id IN (SELECT id FROM doomed)),
edges_after AS (
  SELECT * FROM transfer_k x WHERE x.source_id NOT IN (SELECT id FROM doomed) AND x.target_id NOT IN (SELECT id FROM doomed)),
bookings AS (
  SELECT t.test_id, t.id, CAST(i.seed_number AS BIGINT) AS flow, 0 AS germ, 1 AS is_flow
  FROM inventory_k i JOIN treatment_k t ON t.id = i.treatment_id WHERE t.id NOT IN (SELECT id FROM doomed)
  UNION ALL SELECT test_id, target_id, seed_number, 0, 1 FROM edges_after
  UNION ALL SELECT test_id, source_id, -seed_number, 0, 1 FROM edges_after
  UNION ALL SELECT t.test_id, t.id, 0, c.germinated, 0 FROM count_k c JOIN treatment_k t ON t.id = c.treatment_id
    WHERE t.id NOT IN (SELECT id FROM doomed)),
negative AS (
  SELECT DISTINCT test_id FROM (
    SELECT test_id, id, sum(flow) - sum(germ) AS available, sum(is_flow) AS flows FROM bookings GROUP BY test_id, id)
  WHERE flows > 0 AND available < 0)
SELECT d.test_id, CAST(count(*) AS BIGINT) AS treatments,
  CAST((SELECT count(*) FROM inventory_k i WHERE i.treatment_id IN (SELECT id FROM doomed e WHERE e.test_id = d.test_id))
       AS BIGINT) AS inventory_rows,
  CAST((SELECT count(*) FROM count_k c WHERE c.treatment_id IN (SELECT id FROM doomed e WHERE e.test_id = d.test_id))
       AS BIGINT) AS counts,
  CAST((SELECT count(*) FROM gone g WHERE g.test_id = d.test_id) AS BIGINT) AS transfers,
  d.test_id NOT IN (SELECT test_id FROM negative) AS admitted
FROM doomed d GROUP BY d.test_id"""

GUARDED_TREATMENT_UPDATE_SQL = CLEAN_TRIALS_CTE + """,
changed AS (
  SELECT id, test_id, CASE WHEN id % 97 = 0 THEN true ELSE control END AS control,
         CASE WHEN id % 89 = 0 THEN start_day + 30 ELSE start_day END AS start_day
  FROM treatment_k WHERE id % 97 = 0 OR id % 89 = 0),
starts AS (
  SELECT t.id, coalesce(c.start_day, t.start_day) AS start_day FROM treatment_k t LEFT JOIN changed c ON c.id = t.id),
v8 AS (SELECT DISTINCT c.test_id FROM changed c
       WHERE c.control AND EXISTS (SELECT 1 FROM transfer_k x WHERE c.id IN (x.source_id, x.target_id))),
v9 AS (SELECT DISTINCT x.test_id FROM transfer_k x JOIN starts s ON s.id = x.source_id JOIN starts e ON e.id = x.target_id
       WHERE (x.source_id IN (SELECT id FROM changed) OR x.target_id IN (SELECT id FROM changed))
         AND s.start_day >= e.start_day)
SELECT test_id, CAST(count(*) AS BIGINT) AS requests,
       test_id NOT IN (SELECT test_id FROM v8) AND test_id NOT IN (SELECT test_id FROM v9) AS admitted,
       CASE WHEN test_id IN (SELECT test_id FROM v8) THEN 'V8' WHEN test_id IN (SELECT test_id FROM v9) THEN 'V9' END
         AS first_rule
FROM changed GROUP BY test_id"""

GUARDED_TRANSFER_UPDATE_SQL = CLEAN_TRIALS_CTE + """,
ups AS (SELECT * FROM transfer_request WHERE lower(trim(op, ' ')) = 'update'),
folded AS (
  SELECT test_id, source_id, target_id,
    first(new_source_id ORDER BY requested_at DESC, request_id DESC) FILTER (WHERE new_source_id IS NOT NULL) AS ns,
    first(new_target_id ORDER BY requested_at DESC, request_id DESC) FILTER (WHERE new_target_id IS NOT NULL) AS nt,
    first(seed_number ORDER BY requested_at DESC, request_id DESC) FILTER (WHERE seed_number IS NOT NULL) AS seeds,
    min(seed_number) AS min_seeds
  FROM ups GROUP BY test_id, source_id, target_id),
matched AS (
  SELECT f.*, x.seed_number AS old_seeds FROM folded f LEFT JOIN transfer_k x
  ON x.test_id = f.test_id AND x.source_id = f.source_id AND x.target_id = f.target_id),
changed AS (
  SELECT test_id, source_id AS old_s, target_id AS old_t, coalesce(ns, source_id) AS source_id,
         coalesce(nt, target_id) AS target_id, CAST(coalesce(seeds, old_seeds) AS INTEGER) AS seed_number
  FROM matched WHERE old_seeds IS NOT NULL),
edges_after AS (
  SELECT test_id, source_id, target_id, seed_number FROM transfer_k x
  WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.old_s = x.source_id AND c.old_t = x.target_id)
  UNION ALL SELECT test_id, source_id, target_id, seed_number FROM changed)""" + _BATCH_BOOKINGS + """,
fails AS (
  SELECT test_id, 1 AS pos, 'missing' AS rule FROM matched WHERE old_seeds IS NULL
  UNION ALL SELECT test_id, 2, 'V6' FROM folded WHERE min_seeds < 0
  UNION ALL SELECT e.test_id, 3, 'V2' FROM edges_after e
    JOIN (SELECT source_id, target_id FROM edges_after GROUP BY 1, 2 HAVING count(*) > 1) d
    ON d.source_id = e.source_id AND d.target_id = e.target_id
  UNION ALL SELECT c.test_id, 4, 'V4' FROM changed c
    WHERE NOT EXISTS (SELECT 1 FROM treatment_k t WHERE t.id = c.source_id AND t.test_id = c.test_id)
       OR NOT EXISTS (SELECT 1 FROM treatment_k t WHERE t.id = c.target_id AND t.test_id = c.test_id)
  UNION ALL SELECT c.test_id, 5, 'V8' FROM changed c
    WHERE EXISTS (SELECT 1 FROM treatment_k t WHERE t.control AND t.id IN (c.source_id, c.target_id))
  UNION ALL SELECT c.test_id, 6, 'V9' FROM changed c JOIN treatment_k s ON s.id = c.source_id
    JOIN treatment_k e ON e.id = c.target_id WHERE s.start_day >= e.start_day
  UNION ALL SELECT test_id, 7, 'V10' FROM negative),
first AS (SELECT test_id, arg_min(rule, pos) AS rule FROM fails GROUP BY test_id)
SELECT u.test_id, CAST(count(*) AS BIGINT) AS requests, max(f.rule) IS NULL AS admitted, max(f.rule) AS first_rule
FROM ups u LEFT JOIN first f ON f.test_id = u.test_id GROUP BY u.test_id"""

_LEDGER_OVER_NEW_COUNTS = LEDGER_CTE[len(CLEAN_TRIALS_CTE):].replace("FROM count_k c", "FROM counts_after c")

GUARDED_COUNT_INSERT_SQL = CLEAN_TRIALS_CTE + """,
feed AS (SELECT DISTINCT feed_id, treatment_id, count_day, germinated, discarded FROM count_feed),
cand AS (
  SELECT f.*, t.test_id FROM feed f LEFT JOIN treatment_k t ON t.id = f.treatment_id
  WHERE NOT EXISTS (SELECT 1 FROM count_k c WHERE c.treatment_id = f.treatment_id AND c.count_day = f.count_day
                    AND c.germinated IS NOT DISTINCT FROM f.germinated AND c.discarded IS NOT DISTINCT FROM f.discarded)),
vals AS (SELECT DISTINCT test_id, treatment_id, count_day, germinated, discarded FROM cand),
counts_after AS (
  SELECT treatment_id, count_day, germinated, discarded FROM count_k
  UNION ALL SELECT treatment_id, count_day, germinated, discarded FROM vals WHERE test_id IS NOT NULL)""" + (
    _LEDGER_OVER_NEW_COUNTS
) + """,
days AS (SELECT DISTINCT test_id, id, effective_day AS day FROM ledger),
on_day AS (
  SELECT d.test_id, d.id, d.day,
    coalesce(sum(CASE WHEN l.kind IN ('stocked', 'moved_in') THEN l.amount WHEN l.kind = 'moved_out' THEN -l.amount END), 0)
      - coalesce(sum(CASE WHEN l.kind = 'germinated' THEN l.amount END), 0) AS available,
    count(*) FILTER (WHERE l.kind <> 'germinated') AS flows
  FROM days d JOIN ledger l ON l.id = d.id AND l.effective_day <= d.day GROUP BY d.test_id, d.id, d.day),
timeline AS (SELECT *, lead(day) OVER (PARTITION BY id ORDER BY day) AS next_day FROM on_day WHERE flows > 0),
fails AS (
  SELECT test_id FROM cand WHERE germinated IS NULL OR germinated < 0 OR discarded IS NULL
  UNION ALL SELECT test_id FROM cand c
    WHERE EXISTS (SELECT 1 FROM count_k k WHERE k.treatment_id = c.treatment_id AND k.count_day = c.count_day)
  UNION ALL SELECT test_id FROM vals GROUP BY test_id, treatment_id, count_day HAVING count(*) > 1
  UNION ALL SELECT t.test_id FROM counts_after c JOIN treatment_k t ON t.id = c.treatment_id
    JOIN timeline tl ON tl.test_id = t.test_id AND c.count_day >= tl.day AND (tl.next_day IS NULL OR c.count_day < tl.next_day)
    WHERE tl.available < 0
  UNION ALL SELECT test_id FROM timeline WHERE next_day IS NULL AND available < 0)
SELECT test_id, CAST(count(*) AS BIGINT) AS candidates,
       test_id IS NOT NULL AND test_id NOT IN (SELECT test_id FROM fails WHERE test_id IS NOT NULL) AS admitted
FROM cand GROUP BY test_id"""
