"""Plan shapes that keep the jobs scalable, checked on every job's physical plan."""

from __future__ import annotations

import inspect

import pytest

from revlens.operators.reviews import current_reviews
from revlens.plans import insights, queries, service, steps

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _jobs():
    found = {}
    for module in (queries, insights, service, steps):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[f"{module.__name__.rsplit('.', 1)[-1]}.{name}"] = fn
    return found


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(_jobs()))
def test_no_cross_join_or_python_rows(spark, data_root, name):
    plan = _plan(_jobs()[name](spark, f"{data_root}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_review_dedup_limits_before_the_shuffle(spark, data_root):
    plan = _plan(current_reviews(spark.read.parquet(f"{data_root}/sf0.001/reviews.parquet")))
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    # The partial limit sits below (after, in the printed tree) the exchange.
    assert plan.rfind("WindowGroupLimit") > plan.find("Exchange hashpartitioning")


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = current_reviews(spark.read.parquet(f"{data_root}/sf0.001/reviews.parquet")).select("business_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(business_id), IsNotNull(text)]" in plan
    assert "useful" not in plan.split("ReadSchema:")[1].split("\n")[0]
