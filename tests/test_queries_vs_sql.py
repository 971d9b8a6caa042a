"""Each query against DuckDB running its reference SQL over the same tables."""

from datetime import date

import pytest

from skyledger import jobs

from .conftest import data_dir

DAY = date(2026, 6, 25)

SCALES = ["sf0.01", "odd"]


def test_default_day_is_after_fact_history(spark):
    wh = jobs.open_warehouse(spark, data_dir("sf0.01"))
    assert jobs.next_load_day(wh) == DAY
