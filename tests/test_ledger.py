"""Balances, viability and their quirks on the branching and seasonal trials."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from seedbank.operators import ledger
from trialdata import branching, seasonal


def status_rows(df):
    return sorted((r.id, r.total, r.germinated, r.available) for r in df.collect())


def test_final_status(spark):
    got = status_rows(ledger.seed_status(branching(spark)))
    assert got == [(1, 5, 4, 1), (2, 0, None, 0), (3, 4, None, 4), (4, 1, None, 1), (5, 0, None, 0)]


def test_status_on_day_12(spark):
    assert status_rows(ledger.seed_status(branching(spark), day=12)) == [(1, 5, 4, 1), (2, 1, None, 1), (3, 4, None, 4)]


def test_status_on_day_10(spark):
    assert status_rows(ledger.seed_status(branching(spark), day=10)) == [(1, 10, None, 10)]


def test_status_of_one_test(spark):
    assert len(status_rows(ledger.seed_status(branching(spark), test_id=1))) == 5
    assert status_rows(ledger.seed_status(branching(spark), test_id=2)) == []


def test_viability(spark):
    rows = [(r.id, r.total, r.germinated, r.viable) for r in ledger.viability(branching(spark)).collect()]
    assert rows == [(1, 5, 4, 0.8)]


def test_flows_conserve_seeds(spark):
    flows = ledger.seed_flows(seasonal(spark)).collect()
    assert sum(r.total for r in flows) == sum(r.stocked for r in flows) == 300


def test_seasonal_status(spark):
    t = seasonal(spark)
    final = {r[0]: r[1:] for r in status_rows(ledger.seed_status(t))}
    for i in (1, 2, 3, 4, 10, 16):
        assert final[i] == (50, 0, 50)
    for i in (5, 6, 7, 8, 9, 11, 12, 13, 14, 15):
        assert final[i] == (0, 0, 0)
    day28 = {r[0]: r[1:] for r in status_rows(ledger.seed_status(t, day=28))}
    assert day28 == {1: (50, 0, 50), 2: (50, 0, 50), 3: (50, 0, 50), 4: (50, 0, 50), 5: (0, 0, 0), 11: (0, 0, 0),
                     6: (50, None, 50), 12: (50, None, 50)}
    day0 = {r[0]: r[1:] for r in status_rows(ledger.seed_status(t, day=0))}
    assert day0 == {i: (50, None, 50) for i in (1, 2, 3, 4, 5, 11)}


def test_seasonal_viability_and_compat_failure(spark):
    t = seasonal(spark)
    viable = {r.id: r.viable for r in ledger.viability(t).collect()}
    assert {i for i, v in viable.items() if v == 0.0} == {1, 2, 3, 4, 10, 16}
    assert sum(v is None for v in viable.values()) == 10
    with pytest.raises((PySparkException, CapturedException), match="DIVIDE_BY_ZERO"):
        ledger.viability_compat(t).collect()


def test_equal_inflow_and_stock_merge_only_in_compat(spark):
    t = branching(spark, inventory=[(1, 1, 5), (2, 1, 5), (3, 2, 5)])
    default = {r.id: r.total for r in ledger.seed_status(t).collect()}
    compat = {r.id: r.total for r in ledger.seed_status_compat(t).collect()}
    assert default[2] == 5
    assert compat[2] == 0
    assert {k: v for k, v in default.items() if k != 2} == {k: v for k, v in compat.items() if k != 2}


def test_counts_of_unstocked_treatment_give_no_status(spark):
    t = branching(spark, count=[(1, 11, 4, 0), (6, 12, 9, 0)])
    assert 6 not in {r.id for r in ledger.seed_status(t).collect()}


def test_discards_do_not_lower_available(spark):
    t = branching(spark, count=[(1, 11, 4, 3)])
    assert status_rows(ledger.seed_status(t)) == status_rows(ledger.seed_status(branching(spark)))


def test_compat_types(spark):
    df = ledger.seed_status_compat(branching(spark))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "int", "int", "int"]
