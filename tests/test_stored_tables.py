"""Stored tables keep their rows, whatever layout they start in."""

import shutil
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.functions.payload import decode, is_single_object
from skyledger.functions.timefns import on_utc_days
from skyledger.operators.payloads import archivable
from skyledger.operators.ranking import dense_rank_desc
from skyledger.plans.refresh import refresh_warehouse
from skyledger.sources.tables import Warehouse

from .conftest import data_dir

FLAT = ["current_weather", "dim_city", "dim_weather_condition", "fact_weather_observation",
        "bridge_observation_weather"]
DAY = date(2026, 6, 25)


def flat_copy(root: str) -> Warehouse:
    for name in FLAT:
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", f"{root}/{name}.parquet")


def test_refresh_keeps_every_row_of_flat_tables(spark, scratch):
    flat_copy(scratch)
    wh = Warehouse(spark, scratch)
    before = {n: wh.read(n).collect() for n in FLAT}
    refresh_warehouse(spark, scratch, [DAY])
    after = Warehouse(spark, scratch)
    for name in ("current_weather", "fact_weather_observation", "bridge_observation_weather"):
        left = list(before[name])
        kept = after.read(name).collect()
        assert len(kept) >= len(left)
        assert not set(left) - set(kept)
    count = after.row_count("fact_weather_observation")
    refresh_warehouse(spark, scratch, [DAY])
    assert Warehouse(spark, scratch).row_count("fact_weather_observation") == count


def test_load_jobs_write_in_place_and_add_nothing_twice(spark, scratch):
    flat_copy(scratch)
    cities = jobs.merge_dim_city(spark, scratch, day=DAY, in_place=True).count()
    assert jobs.merge_dim_city(spark, scratch, day=DAY, in_place=True).count() == cities
    conditions = jobs.merge_dim_condition(spark, scratch, in_place=True).count()
    assert jobs.merge_dim_condition(spark, scratch, in_place=True).count() == conditions
    before = Warehouse(spark, scratch).row_count("fact_weather_observation")
    added = jobs.fact_load(spark, scratch, day=DAY, in_place=True).count()
    assert added > 0
    assert Warehouse(spark, scratch).row_count("fact_weather_observation") == before + added
    assert jobs.fact_load(spark, scratch, day=DAY, in_place=True).count() == 0
    assert jobs.bridge_load(spark, scratch, day=DAY, in_place=True).count() > 0
    assert jobs.bridge_load(spark, scratch, day=DAY, in_place=True).count() == 0


def test_day_filter_takes_thousands_of_days(spark):
    first = datetime(2026, 1, 1, 12)
    rows = spark.createDataFrame([(first + timedelta(days=i),) for i in range(10)], "t timestamp")
    every_other = [date(2016, 1, 2) + timedelta(days=2 * i) for i in range(3650)]
    wanted = sum((first + timedelta(days=i)).date() in set(every_other) for i in range(10))
    assert rows.where(on_utc_days(F.col("t"), every_other)).count() == wanted
    assert rows.where(on_utc_days(F.col("t"), [date(2026, 1, 2), date(2026, 1, 3)])).count() == 2


def test_a_body_is_exactly_one_json_object(spark):
    # Bodies made up for the test: is it one object, may the archive keep it.
    bodies = [('{"sys": {"country": "NO"}}', True, True),
              (' {"sys": {"country": null}}\n', True, True),
              ('{"sys": {"country": "NO"}}]', False, False),
              ('{"sys": {"country": "NO"}}] more }', False, False),
              ('{"sys": {"country": "NO"}} junk }', False, False),
              ('{"sys": {"country": "NO"}}, {"a": 1}', False, False),
              ("{'sys': {'country': 'NO'}}", False, False),
              ('{"sys": {"country": "NO"}, "a": 1, "a": 2}', False, True),
              ('{"sys": {"country": "NO"', False, False)]
    rows = spark.createDataFrame([(b, 200) for b, _, _ in bodies], "body string, http_status int")
    objects = {r[0] for r in rows.where(is_single_object(F.col("body"), decode(F.col("body"))))
               .select("body").collect()}
    assert objects == {b for b, single, _ in bodies if single}
    assert {r["body"] for r in archivable(rows).collect()} == {b for b, _, kept in bodies if kept}


def test_ranks_share_ties_and_skip_nulls(spark):
    rows = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("c", 3.0), ("d", None), ("e", 2.0)],
                                 "city string, mean double")
    ranks = {r["city"]: r["rank"] for r in dense_rank_desc(rows, "mean").collect()}
    assert ranks == {"a": 1, "c": 1, "e": 2, "b": 3, "d": None}
