"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from seedbank.plans import change_jobs, dataview_jobs, stream_jobs, trial_jobs
from seedbank.reference_sql import REFERENCE_SQL

from compare import assert_same
from conftest import data_dir

MODULES = (trial_jobs, change_jobs, stream_jobs, dataview_jobs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, folder):
    source = data_dir(folder)
    assert_same(job(name)(spark, source), source, REFERENCE_SQL[name])
