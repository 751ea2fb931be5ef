"""SQL users get the same balances and methods as the DataFrame jobs."""

from seedbank.functions.sql import register_trial_sql
from trialdata import branching


def test_table_functions_and_views(spark):
    register_trial_sql(spark, branching(spark))
    def rows(q):
        return sorted(tuple(r) for r in spark.sql(q).collect())

    assert rows("SELECT id, total, germinated, available FROM seed_status(1, 12)") == [
        (1, 5, 4, 1), (2, 1, None, 1), (3, 4, None, 4)]
    assert rows("SELECT id, total, germinated, available FROM seed_status(day => 10)") == [(1, 10, None, 10)]
    assert len(rows("SELECT * FROM seed_status()")) == 5
    assert rows("SELECT * FROM seed_status(2)") == []
    assert rows("SELECT id, viable FROM viability") == [(1, 0.8)]
    assert rows("SELECT path FROM longest_method(1)") == [([1, 2, 3, 5],), ([1, 2, 4],)]
