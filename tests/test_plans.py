"""Plan shape: no Python in the hot path, pushed-down filters, pruned scans."""

import pytest

from lodgeflow.plans import job_queries as jobs
from lodgeflow.plans import table_queries as tables

LAZY_QUERIES = [
    tables.normalized_listing_text,
    tables.integer_prices,
    tables.audit_price_units,
    tables.calendar_price_losses,
    tables.calendar_conflicting_versions,
    tables.listings_merged_by_cleaning,
    tables.raw_blank_profile,
    tables.estimated_distinct_rows,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_udfs(spark, small, query):
    plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_projection_reaches_the_scan(spark, small):
    plan = tables.trimmed_names(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,name:string>" in plan


def test_probe_filters_are_pushed_down(spark, small):
    plan = tables.calendar_value_probes(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(listing_id), EqualTo(listing_id,7316)]" in plan


def test_audit_report_has_no_python(spark, small):
    plan = jobs.audit_report(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def test_keyed_job_shuffles_once_on_the_key(spark, small):
    from lodgeflow.plans.etl import one_row_per_key
    from lodgeflow.plans.specs import CALENDAR

    raw = spark.read.parquet(f"{small}/calendar.parquet")
    merged = one_row_per_key(CALENDAR, CALENDAR.clean(raw, dedupe=False))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(listing_id" in plan
    assert plan.index("WindowGroupLimit") < plan.rindex("Partial")
