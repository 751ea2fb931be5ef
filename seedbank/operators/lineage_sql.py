"""Reference SQL (DuckDB) for lineage over the transfer graph, used to test the Spark jobs."""

from seedbank.plans.snapshot_sql import CLEAN_TRIALS_CTE

_TERMINALS = """,
terminal AS (
  SELECT DISTINCT x.test_id, x.target_id AS id FROM transfer_k x
  WHERE x.target_id NOT IN (SELECT source_id FROM transfer_k))"""

TERMINAL_TREATMENTS_SQL = CLEAN_TRIALS_CTE + _TERMINALS + "\nSELECT test_id, id FROM terminal"

_PATHS = CLEAN_TRIALS_CTE + _TERMINALS + """,
paths AS (
  WITH RECURSIVE p(test_id, terminal_id, head_id, path) AS (
    SELECT t.test_id, t.id, x.source_id, [x.source_id, x.target_id]
    FROM terminal t JOIN transfer_k x ON x.target_id = t.id
    UNION ALL
    SELECT p.test_id, p.terminal_id, x.source_id, list_prepend(x.source_id, p.path)
    FROM p JOIN transfer_k x ON x.target_id = p.head_id
    WHERE NOT list_contains(p.path, x.source_id))
  SELECT * FROM p)"""

LINEAGE_PATHS_SQL = _PATHS + "\nSELECT test_id, terminal_id, head_id, path FROM paths"

LONGEST_METHOD_SQL = _PATHS + """
SELECT test_id, terminal_id, path FROM (
  SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY len(path) DESC, path) AS rn FROM paths)
WHERE rn = 1"""

TREATMENT_DESCENDANTS_SQL = CLEAN_TRIALS_CTE + """,
reach AS (
  WITH RECURSIVE r(id, descendant_id, hops) AS (
    SELECT source_id, target_id, 1 FROM transfer_k
    UNION
    SELECT r.id, x.target_id, r.hops + 1 FROM r JOIN transfer_k x ON x.source_id = r.descendant_id
    WHERE r.hops < (SELECT count(*) FROM treatment_k))
  SELECT id, descendant_id, min(hops) AS hops FROM r GROUP BY id, descendant_id)
SELECT t.test_id, r.id, r.descendant_id, CAST(r.hops AS INTEGER) AS hops
FROM reach r JOIN treatment_k t ON t.id = r.id"""

SEED_PROVENANCE_SQL = CLEAN_TRIALS_CTE + """,
reach AS (
  WITH RECURSIVE r(inventory_id, id, hops) AS (
    SELECT inventory_id, treatment_id, 0 FROM inventory_k
    UNION
    SELECT r.inventory_id, x.target_id, r.hops + 1 FROM r JOIN transfer_k x ON x.source_id = r.id
    WHERE x.seed_number > 0 AND r.hops < (SELECT count(*) FROM treatment_k))
  SELECT inventory_id, id, min(hops) AS hops FROM r GROUP BY inventory_id, id)
SELECT t.test_id, r.id, r.inventory_id, CAST(r.hops AS INTEGER) AS hops
FROM reach r JOIN treatment_k t ON t.id = r.id"""

METHOD_OUTCOMES_SQL = _PATHS + """,
methods AS (
  SELECT test_id, terminal_id, path FROM (
    SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY len(path) DESC, path) AS rn FROM paths)
  WHERE rn = 1),
germ AS (SELECT treatment_id, sum(germinated) AS g FROM count_k GROUP BY treatment_id),
stock AS (SELECT treatment_id, sum(seed_number) AS s FROM inventory_k GROUP BY treatment_id),
flows AS (
  SELECT x.target_id AS id, x.seed_number AS n FROM transfer_k x
  UNION ALL SELECT x.source_id, -x.seed_number FROM transfer_k x
  UNION ALL SELECT treatment_id, seed_number FROM inventory_k),
left_over AS (
  SELECT f.id, sum(f.n) - coalesce(max(g.g), 0) AS available FROM flows f LEFT JOIN germ g ON g.treatment_id = f.id
  GROUP BY f.id)
SELECT m.test_id, m.terminal_id, CAST(len(m.path) AS INTEGER) AS length,
       CAST(coalesce((SELECT s FROM stock WHERE treatment_id = m.path[1]), 0) AS BIGINT) AS head_stocked,
       CAST(coalesce((SELECT sum(g) FROM germ WHERE list_contains(m.path, treatment_id)), 0) AS BIGINT) AS germinated_along,
       CAST((SELECT available FROM left_over WHERE id = m.terminal_id) AS BIGINT) AS terminal_available
FROM methods m"""

TRANSFER_CYCLES_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT source_id AS s, target_id AS t FROM germ_transfer WHERE source_id IS NOT NULL AND target_id IS NOT NULL),
r(origin, node, hops) AS (
  SELECT s, t, 1 FROM edges
  UNION
  SELECT r.origin, e.t, r.hops + 1 FROM r JOIN edges e ON e.s = r.node
  WHERE r.hops < (SELECT count(*) FROM edges) AND r.origin <> r.node)
SELECT origin AS id, CAST(min(hops) AS INTEGER) AS cycle_length FROM r WHERE origin = node GROUP BY origin"""

_SEQUENCES = _PATHS + """,
methods AS (
  SELECT test_id, terminal_id, path FROM (
    SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY len(path) DESC, path) AS rn FROM paths)
  WHERE rn = 1),
steps AS (SELECT terminal_id, generate_subscripts(path, 1) AS pos, unnest(path) AS tid FROM methods)
SELECT s.terminal_id,
       list(CASE WHEN t.night_temp IS NULL THEN CAST(t.day_temp AS VARCHAR)
                 ELSE CAST(t.day_temp AS VARCHAR) || '/' || CAST(t.night_temp AS VARCHAR) END ORDER BY s.pos) AS sequence
FROM steps s JOIN treatment_k t ON t.id = s.tid GROUP BY s.terminal_id"""

METHOD_SEQUENCES_SQL = (
    "SELECT q.sequence, CAST(count(*) AS BIGINT) AS methods, CAST(sum(o.head_stocked) AS BIGINT) AS stocked, "
    "CAST(sum(o.germinated_along) AS BIGINT) AS germinated FROM ("
    + METHOD_OUTCOMES_SQL
    + ") o JOIN ("
    + _SEQUENCES
    + ") q ON q.terminal_id = o.terminal_id GROUP BY q.sequence"
)
