"""Each job with a SQL statement of its result matches that SQL run on DuckDB."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import frames_equal, run_sql

PLAN_MODULES = [
    "payscope.plans.postings",
    "payscope.plans.pay_reports",
    "payscope.plans.survey",
    "payscope.plans.sources",
    "payscope.plans.skills",
    "payscope.plans.statistics",
    "payscope.plans.warehouse",
    "payscope.plans.quality",
    "payscope.plans.pay_structure",
    "payscope.plans.companies",
    "payscope.plans.mappings",
]


def _cases():
    cases = []
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL"):
                fn_name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, fn_name, None)
                if callable(fn):
                    cases.append(pytest.param(fn, getattr(mod, attr), id=f"{mod_name.rsplit('.', 1)[1]}.{fn_name}"))
    return cases


@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_sql(spark, sf001, job, sql):
    actual = job(spark, sf001).toPandas()
    expected = run_sql(sf001, sql)
    problem = frames_equal(actual, expected)
    assert problem is None, problem
