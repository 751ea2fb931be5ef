"""SQL access to the trial tables: views and table functions over one snapshot.

After ``register_trial_sql`` a SQL user can write, for example::

    SELECT * FROM seed_status()             -- final balances of every test
    SELECT * FROM seed_status(7, 60)        -- test 7 as of day 60
    SELECT * FROM viability WHERE viable > 0.5
    SELECT * FROM longest_method(7)

The functions are temporary SQL table functions with default arguments; their
bodies are plain SQL over the ``seed_ledger`` and ``longest_methods`` views, so
Catalyst plans them like any other query.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from seedbank.operators import ledger, lineage
from seedbank.trials import Trials

SEED_STATUS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION seed_status(test BIGINT DEFAULT NULL, day INT DEFAULT NULL)
RETURNS TABLE (test_id BIGINT, id BIGINT, total BIGINT, germinated BIGINT, available BIGINT)
RETURN
  SELECT test_id, id, total, germinated, total - coalesce(germinated, 0) AS available
  FROM (
    SELECT test_id, id,
           coalesce(sum(CASE WHEN kind IN ('stocked', 'moved_in') THEN amount
                             WHEN kind = 'moved_out' THEN -amount END), 0) AS total,
           sum(CASE WHEN kind = 'germinated' THEN amount END) AS germinated,
           count(CASE WHEN kind <> 'germinated' THEN 1 END) AS flows
    FROM seed_ledger
    WHERE (seed_status.test IS NULL OR test_id = seed_status.test)
      AND (seed_status.day IS NULL OR effective_day <= seed_status.day)
    GROUP BY test_id, id)
  WHERE flows > 0
"""

LONGEST_METHOD_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION longest_method(test BIGINT DEFAULT NULL)
RETURNS TABLE (test_id BIGINT, terminal_id BIGINT, path ARRAY<BIGINT>)
RETURN
  SELECT test_id, terminal_id, path FROM longest_methods
  WHERE longest_method.test IS NULL OR test_id = longest_method.test
"""


def register_seed_status(spark: SparkSession, t: Trials) -> None:
    """Register the ledger and the ``seed_status`` table function alone."""
    ledger.ledger(t).createOrReplaceTempView("seed_ledger")
    spark.sql(SEED_STATUS_FUNCTION)


def register_trial_sql(spark: SparkSession, t: Trials, methods: bool = True) -> None:
    """Register the trial tables, viability and the table functions.

    The longest methods are walked for all trials before they can be asked for; leave them out
    with ``methods=False`` when only balances are wanted.
    """
    for name, df in t.tables().items():
        df.createOrReplaceTempView(name)
    ledger.viability(t).createOrReplaceTempView("viability")
    register_seed_status(spark, t)
    if methods:
        lineage.longest_method(t).createOrReplaceTempView("longest_methods")
        spark.sql(LONGEST_METHOD_FUNCTION)
