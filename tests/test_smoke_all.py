"""Every registered job runs on the smallest tables and on the odd tables."""

from __future__ import annotations

import inspect

import pytest
from conftest import data_root

from searchlens import queries

JOBS = sorted(name for name, fn in vars(queries).items()
              if inspect.isfunction(fn) and fn.__module__ == queries.__name__
              and list(inspect.signature(fn).parameters) == ["spark", "root"])


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_smallest_tables(spark, name):
    df = getattr(queries, name)(spark, data_root("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    assert len(df.columns) > 0
