"""Every job that has a DuckDB statement returns the same rows as it, on
the small data folder and on the folder of odd rows (nulls, repeated rows,
repeated keys)."""

from __future__ import annotations

import pytest

from compare import assert_same_bag
from conftest import data_root
from millwright.plans import changes, factory, snapshots, streams
from millwright.plans.statements import all_statements

STATEMENTS = all_statements()
MODULES = (factory, changes, snapshots, streams)
LIBRARY_JOBS = sorted(n for n in STATEMENTS if any(hasattr(m, n) for m in MODULES))


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_sql(spark, name, folder):
    data_dir = data_root() / folder
    result = job(name)(spark, str(data_dir))
    assert_same_bag(result, data_dir, STATEMENTS[name])
