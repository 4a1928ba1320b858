"""Every job that has equivalent SQL beside it must return exactly what that SQL returns.

Runs on the smallest scale and on the deliberately dirty copy of the tables (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_frames_match, duck_query

JOB_MODULES = ["tillroll.plans.analytics", "tillroll.plans.quality", "tillroll.plans.sampling",
               "tillroll.plans.loading", "tillroll.plans.sales", "tillroll.plans.feed", "tillroll.plans.customers", "tillroll.plans.trends", "tillroll.streaming.jobs"]


def _cases():
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name in sorted(dir(module)):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and callable(getattr(module, name)):
                yield pytest.param(getattr(module, name), sql, id=name)


@pytest.mark.parametrize("job, sql", list(_cases()))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_equivalent_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_frames_match(job(spark, tables_dir), duck_query(tables_dir, sql))
