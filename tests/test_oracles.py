"""Every job with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from revlens.plans import insights, queries, steps
from revlens.plans.oracles import ORACLE_SQL
from tests.helpers import diff, duck_connection, duck_rows, spark_rows

SCALES = ("sf0.01",)

# Step names whose job function is named after the operator it applies.
STEP_FUNCTIONS = {"normalize_text": steps.normalize_text_step}


def job(name):
    if name in STEP_FUNCTIONS:
        return STEP_FUNCTIONS[name]
    return next(getattr(module, name) for module in (queries, insights, steps) if hasattr(module, name))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_oracle(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    got = spark_rows(job(name)(spark, tables))
    want = duck_rows(duck_connection(tables), ORACLE_SQL[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_oracle_on_odd_rows(spark, data_root, name):
    tables = f"{data_root}/odd"
    got = spark_rows(job(name)(spark, tables))
    want = duck_rows(duck_connection(tables), ORACLE_SQL[name])
    assert got == want, diff(got, want)
