"""Hourly series, spells, forecasts and neighbours against plain Python over small random tables."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import neighbours, series

from .conftest import data_dir
from .oracle import normalise

UTC = timezone.utc
HOUR = timedelta(hours=1)


def line_value(readings, at):
    """Mean of the readings at ``at``, else the value on the line between its neighbours."""
    times = defaultdict(list)
    for t, v in readings:
        if v is not None:
            times[t].append(v)
    mean = {t: sum(v) / len(v) for t, v in times.items()}
    if at in mean:
        return mean[at]
    before, after = max((t for t in mean if t < at), default=None), min((t for t in mean if t > at), default=None)
    if before is None or after is None:
        return None
    return mean[before] + (mean[after] - mean[before]) * ((at - before) / (after - before))


def test_hourly_series(spark):
    pick = random.Random(5)
    start = datetime(2026, 3, 1, tzinfo=UTC)
    rows = [(9, start + HOUR / 2, 1.0, 1, 1), (9, None, 1.0, 1, 1)]  # no full hour
    for city in (1, 2, 3):
        for _ in range(40):
            at = start + HOUR * pick.choice([pick.randrange(200), pick.uniform(0, 60), pick.uniform(150, 200)])
            rows.append((city, at, *[pick.choice([None, pick.randrange(90)]) for _ in range(3)]))
            if pick.random() < 0.2:
                rows.append((city, at, 5.0, None, 7))
    rows = [(c, t, None if a is None else float(a), b, d) for c, t, a, b, d in rows]
    fact = spark.createDataFrame(
        rows, "city_id long, observation_time timestamp, temperature double, humidity long, pressure long")
    want = []
    for city in (1, 2, 3):
        own = [r for r in rows if r[0] == city]
        first, last = min(r[1] for r in own), max(r[1] for r in own)
        for h in range(201):
            at = start + HOUR * h
            if first <= at <= last:
                want.append((city, int(at.timestamp()), *[line_value([(r[1], r[i]) for r in own], at) for i in (2, 3, 4)],
                             sum(at <= r[1] < at + HOUR for r in own)))
    got = series.hourly_series(fact).withColumn("hour", F.unix_seconds("hour"))
    assert normalise(map(tuple, got.collect()), 6) == normalise(want, 6)


def spells(days):
    """(kind, start, end, days, extreme) of one city's {date: (max, min)}."""
    highs = sorted(h for h, _ in days.values() if h is not None)
    lows = sorted(x for _, x in days.values() if x is not None)
    warm = next(v for v in highs if 10 * sum(h <= v for h in highs) >= 9 * len(highs))
    cool = next(v for v in lows if 10 * sum(x <= v for x in lows) >= len(lows))
    for kind, best, beyond in [("hot", max, lambda d: d[0] is not None and d[0] > warm),
                               ("cold", min, lambda d: d[1] is not None and d[1] < cool)]:
        run = []
        for day in [min(days) + timedelta(days=i) for i in range((max(days) - min(days)).days + 2)]:
            if day in days and beyond(days[day]):
                run.append(day)
                continue
            if len(run) >= 3:
                yield kind, run[0], run[-1], len(run), best(days[d][kind == "cold"] for d in run)
            run = []


def test_temperature_spells(spark):
    pick = random.Random(6)
    cities = {}
    for city, length in enumerate([10, 30, 70, 90, 110, 200, 365], 1):
        days, level = {}, 0
        for i in range(length):
            level = 0.9 * level + pick.gauss(0, 3)
            if pick.random() < 0.97:
                high = None if pick.random() < 0.02 else float(round(level) + 5)
                days[date(2026, 1, 1) + timedelta(days=i)] = (high, float(round(level) - 5))
        cities[city] = days
    rows = [(c, d, *v) for c, days in cities.items() for d, v in days.items()] + [(1, None, 99.0, -99.0)]
    daily = spark.createDataFrame(rows, "city_id long, date date, max_temperature double, min_temperature double")
    want = [(c, *s) for c, days in cities.items() for s in spells(days)]
    assert {w[1] for w in want} == {"hot", "cold"}
    assert normalise(map(tuple, series.temperature_spells(daily).collect())) == normalise(want)


def test_forecast_ignores_what_comes_later(spark):
    pick = random.Random(7)
    rows = [(c, date(2026, 3, 1) + timedelta(days=i), pick.gauss(c, 4)) for c in range(6) for i in range(50)]
    rows += [(7, date(2026, 4, 19), 3.0), (8, None, 1.0)]  # too short a history
    changed = [(c, d, t + 50 if d and d >= date(2026, 4, 10) else t) for c, d, t in rows]
    schema = "city_id long, date date, avg_temperature double"
    one, two = ({(r["city_id"], r["date"]): r for r in series.temperature_forecast(
        spark.createDataFrame(x, schema)).collect()} for x in (rows, changed))
    assert one.keys() == two.keys() and len(one) == 6 * 29
    for key, row in one.items():
        assert (row["avg_temperature"] is None) == (key[1] == date(2026, 4, 20))
        if key[1] <= date(2026, 4, 10):
            assert row["predicted_temperature"] == pytest.approx(two[key]["predicted_temperature"])
    assert series.temperature_forecast(spark.createDataFrame([], schema)).count() == 0


def test_forecast_beats_the_weekly_mean(spark):
    folder = data_dir("sf0.01")
    means = defaultdict(dict)
    for r in jobs.daily_summary(spark, folder).where("date IS NOT NULL AND avg_temperature IS NOT NULL").collect():
        means[r["city_id"]][r["date"]] = r["avg_temperature"]
    ours, weekly = [], []
    for r in jobs.temperature_forecast(spark, folder).where("avg_temperature IS NOT NULL").collect():
        before = [means[r["city_id"]][d] for d in sorted(means[r["city_id"]]) if d < r["date"]][-7:]
        ours.append(abs(r["predicted_temperature"] - r["avg_temperature"]))
        weekly.append(abs(sum(before) / 7 - r["avg_temperature"]))
    assert len(ours) >= 300 and sum(ours) <= sum(weekly)


def kilometres(a, b):
    (la, lo), (lb, mo) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_neighbour_comparison(spark):
    pick = random.Random(8)
    dim, fact, cities = [], [], {}
    for i in range(120):
        # a dense region, places all over the globe, and some places that share coordinates
        place = (pick.uniform(50, 51), pick.uniform(8, 9)) if i % 2 else (pick.uniform(-90, 90), pick.uniform(-180, 180))
        place = (10.0, 179.9) if i % 10 == 0 else place
        key = (f"city{i // 2}", None if i % 2 else "XX")
        dim.append((i, *key, *place))
        fact += [(i, t) for t in (float(i), None, 4.0)]
        cities[key] = (place, (i + 4) / 2)
    dim += [(500, "city3", "XX", 0.0, 0.0), (501, "nowhere", "XX", None, 1.0), (502, "silent", "XX", 1.0, 1.0)]
    fact += [(500, 30.0), (501, 1.0), (502, None)]
    cities[("city3", "XX")] = (cities[("city3", "XX")][0], (6 + 4 + 30) / 3)
    want = []
    for key, (place, mean) in cities.items():
        near = sorted((kilometres(place, p), k[0], k[1] is not None, k[1] or "", m)
                      for k, (p, m) in cities.items() if k != key)[:5]
        around = sum(n[-1] for n in near) / 5
        want.append((*key, mean, around, mean - around, near[-1][0]))
    dims = spark.createDataFrame(dim, "city_id long, city_name string, country string, latitude double, longitude double")
    facts = spark.createDataFrame(fact, "city_id long, temperature double")
    got = neighbours.neighbour_comparison(facts, dims)
    assert normalise(map(tuple, got.collect()), 5) == normalise(want, 5)
    alone = neighbours.neighbour_comparison(facts, dims.where("city_id = 1")).collect()
    assert [tuple(r)[2:] for r in alone] == [(2.5, None, None, None)]
