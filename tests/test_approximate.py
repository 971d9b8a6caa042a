"""Approximate aggregates against exact values, within their stated error."""

import bisect
import math
from collections import defaultdict

import pytest

from skyledger import jobs
from skyledger.operators import analytics

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_within_one_percent_of_rank(spark, scale):
    folder = data_dir(scale)
    fact = spark.read.parquet(f"{folder}/fact_weather_observation.parquet")
    groups = defaultdict(list)
    for r in fact.where("observation_time is not null and temperature is not null").collect():
        t = r["observation_time"]
        groups[(r["city_id"], t.year, t.month)].append(r["temperature"])
    got = jobs.approx_city_temperature_percentiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["city_id"], r["month"].year, r["month"].month)])
        n = len(values)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            want = math.ceil(q * n)
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            assert lo <= hi, "returned value is not a temperature of the group"
            assert lo - slack <= want <= hi + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_cities_within_tolerance(spark, scale):
    folder = data_dir(scale)
    fact = spark.read.parquet(f"{folder}/fact_weather_observation.parquet")
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in fact.where("observation_time is not null").collect():
        day = r["observation_time"].date()
        exact[day].add(r["city_id"])
        counts[day] += 1
    got = jobs.approx_distinct_cities_per_day(spark, folder).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        want = len(exact[r["date"]])
        assert r["observation_count"] == counts[r["date"]]
        assert abs(r["active_cities"] - want) <= 0.10 * want
        close += abs(r["active_cities"] - want) <= 0.05 * want
    assert close >= 0.95 * len(got)


def test_compass_sectors(spark):
    from datetime import datetime
    rows = [(f"o{d}", 1, datetime(2026, 3, 1, 6), 10.0, 10.0, 9.0, 11.0, 1000, 1000, 900, 50,
             2.0, d, 10000, 20) for d in (0, 22, 23, 67, 68, 180, 337, 338, 359, 360, 719)]
    from skyledger.schemas import FACT_WEATHER_OBSERVATION
    fact = spark.createDataFrame(rows, FACT_WEATHER_OBSERVATION)
    got = {r["sector"]: r["n"] for r in analytics.wind_direction_mix(fact).collect()}
    assert got == {"N": 6, "NE": 2, "E": 1, "S": 1, "NW": 1}
