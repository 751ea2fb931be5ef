"""Approximate viability percentiles are within the stated rank error of the exact ones."""

import math

from seedbank.operators import analytics, ledger
from seedbank.plans.snapshot import trial_snapshot
from conftest import data_dir


def test_quantile_ranks_within_one_percent(spark):
    for folder in ("sf0.001", "odd"):
        t = trial_snapshot(spark, data_dir(folder))
        viable = ledger.viability(t).where("viable IS NOT NULL").join(t.treatment.select("id", "moisture"), "id")
        groups = {}
        for r in viable.collect():
            groups.setdefault(r.moisture, []).append(r.viable)
        got = {r.moisture: r for r in analytics.approx_viability_quantiles(t).collect()}
        assert set(got) == set(groups)
        for moisture, values in groups.items():
            values.sort()
            n = len(values)
            assert got[moisture].n == n
            slack = max(1, math.ceil(0.01 * n))
            for q, value in ((0.1, got[moisture].p10), (0.5, got[moisture].p50), (0.9, got[moisture].p90)):
                exact = max(1, math.ceil(q * n))
                ranks = [i + 1 for i, v in enumerate(values) if v == value]
                assert ranks and min(abs(r - exact) for r in ranks) <= slack, (folder, moisture, q)
