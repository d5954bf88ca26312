"""Every job that has a DuckDB reference query returns the same rows as it.

The score jobs are covered at a larger scale in ``test_scoring``; here every
other job is compared on the smallest generated tables and on the odd tables,
which hold nulls, repeated rows and repeated keys.
"""

import contextlib
import importlib
import io

import pytest

from accountlens.plans import reference_sql, reference_sql_names
from reference import assert_matches
from test_scoring import SCORE_JOBS

PLAN_MODULES = ["actions", "activity", "identity", "links", "loading", "model", "pipelines", "quality",
                "records", "scoring", "streams"]
OTHER_JOBS = [n for n in reference_sql_names() if n not in SCORE_JOBS]


#: Plan nodes that mean rows cross into Python one at a time, or all pairs are formed.
FORBIDDEN_PLAN_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def params(name, tables):
    """Deploying the model reports ``created`` only into an empty namespace, so each run gets its own."""
    return {"namespace": f"model_{tables}"} if name == "model_deploy" else {}


def job(name):
    for module in PLAN_MODULES:
        fn = getattr(importlib.import_module(f"accountlens.plans.{module}"), name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def test_every_reference_has_a_job():
    for name in reference_sql_names():
        job(name)


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_smallest_tables_match_reference(spark, sf0001, name):
    df = job(name)(spark, sf0001, **params(name, "smallest"))
    plan = physical_plan(df)
    assert not [n for n in FORBIDDEN_PLAN_NODES if n in plan], plan
    assert_matches(df, sf0001, reference_sql(name))


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_odd_tables_match_reference(spark, odd_dir, name):
    assert_matches(job(name)(spark, odd_dir, **params(name, "odd")), odd_dir, reference_sql(name))
