"""Physical plans: filters reach the scan, and no plan runs Python per row."""

from datetime import date

import pytest

from skyledger import jobs

from .conftest import data_dir

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark):
    plan = _plan(jobs.ingested_on_day(spark, data_dir("sf0.01"), date(2026, 6, 25)))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "ingestion_timestamp" in pushed.split("PushedFilters")[1]


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.monthly_temperature(spark, data_dir("sf0.01")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    read = schema.split("ReadSchema:")[1]
    assert "temperature" in read and "wind_speed" not in read and "pressure" not in read


@pytest.mark.parametrize("name", ["daily_summary", "rain_frequency", "city_comparison",
                                  "flatten_payloads", "rejected_payloads", "merge_counts",
                                  "pending_corrections", "daily_condition_mix"])
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not [n for n in PYTHON_NODES if n in plan]
