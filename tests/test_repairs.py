"""Catch-up, corrections, merged cities, climate groups and roster runs, on rows made up for the tests."""

import json
from datetime import date, timedelta

import numpy as np
import pytest

from skyledger import jobs
from skyledger.operators.grouping import climate_groups
from skyledger.operators.payloads import flatten_payloads
from skyledger.plans.catch_up import catch_up
from skyledger.plans.refresh import MART_TABLES, STAR_TABLES, refresh_warehouse
from skyledger.schemas import TABLES
from skyledger.sources.tables import Warehouse
from tests.test_landed_files import NOON, response


def write(spark, root, name, rows):
    """A table from dicts; columns that a row lacks are 0 in bigint columns, else NULL."""
    schema = TABLES[name]
    default = {f.name: 0 if f.dataType.simpleString() == "bigint" else None for f in schema}
    spark.createDataFrame([tuple((default | r)[c] for c in schema.names) for r in rows], schema).write.parquet(
        f"{root}/{name}.parquet")


def staged(city, hour, temperature, ingested, country="NP"):
    return {"city_name": city, "country": country, "observation_time": NOON + timedelta(hours=hour),
            "temperature": temperature, "temp_min": temperature, "temp_max": temperature, "weather_id": 800,
            "ingestion_timestamp": NOON + timedelta(hours=ingested)}


def fact(key, city_id, hour, temperature):
    return {"observation_id": key, "city_id": city_id, "temperature": temperature,
            "observation_time": None if hour is None else NOON + timedelta(hours=hour)}


def test_catch_up_builds_on_the_day_before_and_can_be_repeated(spark, scratch):
    for name in ("dim_city", "dim_weather_condition", "fact_weather_observation", "bridge_observation_weather"):
        write(spark, scratch, name, [])
    write(spark, scratch, "current_weather", [staged("Old", -200, 1.0, -200)])
    write(spark, scratch, "weather_payloads", [
        landed(1, 0, "A", 0, 1.0), landed(2, 1, "A", 0, 3.0), landed(3, 1, "A", 60, 5.0),
        landed(4, 24, "A", 0, 9.0), landed(5, 25, "B", 24 * 60, 7.0),
        landed(6, 25, "B", 0, 2.0) | {"body": "{cut"}])
    want = [("A", date(2026, 3, 1), 4.0, 2), ("B", date(2026, 3, 2), 7.0, 1)]
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        daily = jobs.warehouse_catch_up(spark, scratch, in_place=True).join(wh.read("dim_city"), "city_id")
        assert sorted((r["city_name"], r["date"], r["avg_temperature"], r["observation_count"])
                      for r in daily.collect()) == want
        assert {(r["city_name"], r["temperature"]) for r in wh.read("current_weather").collect()} == {
            ("Old", 1.0), ("A", 9.0), ("A", 5.0), ("B", 7.0)}
        assert wh.read("rejected_payloads").count() == 1 and wh.read("bridge_observation_weather").count() == 3


def empty_star(spark, root):
    for name in STAR_TABLES:
        write(spark, root, name, [])


def test_catch_up_takes_no_more_jobs_for_more_days(spark, scratch):
    def jobs_for(days):
        root, context = f"{scratch}/{days}", spark.sparkContext
        empty_star(spark, root)
        write(spark, root, "current_weather", [staged("Old", -200, 1.0, -200)])
        write(spark, root, "weather_payloads", [landed(i, 24 * i, "A", 24 * 60 * i, 1.0) for i in range(days)])
        context.setJobGroup(root, "catch up")
        catch_up(spark, Warehouse(spark, root).read("weather_payloads"), root)
        context.setJobGroup("", "")
        return len(context.statusTracker().getJobIdsForGroup(root))

    assert 0 < jobs_for(5) < 1.5 * jobs_for(1)


def landed(i, hours, name, minutes, degrees, **extra):
    """A response that landed `hours` after noon, for an observation `minutes` after noon."""
    main = json.loads(response(name))["main"] | {"temp": degrees}
    return {"payload_id": i, "requested_city": name, "run_hour": NOON, "landed_at": NOON + timedelta(hours=hours),
            "source_file": f"f{i}", "layout": "jsonl", "http_status": 200,
            "body": response(name, minutes, main=main, **extra)}


def test_dashboards_get_only_new_and_altered_rows(spark, scratch):
    write(spark, scratch, "dim_city", [{"city_id": 1, "city_name": "A", "country": "NP"},
                                       {"city_id": 2, "city_name": "B", "country": "NP"}])
    write(spark, scratch, "fact_weather_observation", [
        fact("a", 1, -48, 1.0), fact("b", 1, 24, 4.0), fact("n", 1, None, 0.0), fact("c", 2, 0, 4.0)])
    for name in ("current_weather", "dim_weather_condition", "bridge_observation_weather"):
        write(spark, scratch, name, [])
    # A late reading of 2026-03-01 adds that day; the day after it keeps its mean, but not its trend.
    write(spark, scratch, "weather_payloads", [landed(1, 30, "A", 0, 6.0)])
    before = {(r["city_id"], r["date"]): r for r in jobs.dashboard_table(spark, scratch).collect()}
    changes = jobs.dashboard_changes(spark, scratch, in_place=True).collect()
    assert {(r["city_id"], r["date"]): (r["change"], r["avg_temperature"], r["temperature_trend"]) for r in changes} == {
        (1, date(2026, 3, 1)): ("added", 6.0, "INCREASING"), (1, date(2026, 3, 2)): ("changed", 4.0, "DECREASING")}
    after = {(r["city_id"], r["date"]): r for r in jobs.dashboard_table(spark, scratch).collect()}
    columns = [c for c in changes[0].asDict() if c != "change"]
    patched = {k: tuple(r) for k, r in before.items()} | {
        (r["city_id"], r["date"]): tuple(r[c] for c in columns) for r in changes}
    assert patched == {k: tuple(r) for k, r in after.items()}
    assert jobs.dashboard_changes(spark, scratch, in_place=True).count() == 0


def test_every_condition_of_a_response_is_linked(spark, scratch):
    def sky(*ids):
        return [{"id": i, "main": f"m{i}", "description": "d", "icon": "i"} for i in ids]

    for name in ("dim_city", "dim_weather_condition", "fact_weather_observation", "current_weather",
                 "bridge_observation_weather"):
        write(spark, scratch, name, [])
    write(spark, scratch, "weather_payloads", [
        landed(1, 0, "A", 0, 1.0, weather=sky(800, 500)), landed(2, 1, "A", 0, 1.0, weather=sky(800, 701, "741", 701)),
        landed(3, 1, "A", 60, 1.0, weather=sky(800, "fog", None, True) + [{"main": "no id"}]),
        landed(4, 2, "B", 0, 1.0, weather=sky(600)), landed(5, 2, "B", 60, 1.0, weather=sky("x", 900))])
    pairs = jobs.link_all_conditions(spark, scratch, in_place=True)
    wh = Warehouse(spark, scratch)
    named = pairs.join(wh.read("fact_weather_observation"), "observation_id").join(wh.read("dim_city"), "city_id")
    assert sorted((r["city_name"], r["observation_time"].hour, r["weather_id"]) for r in named.collect()) == [
        ("A", 12, 701), ("A", 12, 741)]
    assert wh.read("bridge_observation_weather").count() == 5
    assert {r["weather_id"]: r["main"] for r in wh.read("dim_weather_condition").collect()} == {
        i: f"m{i}" for i in (600, 701, 741, 800)}
    assert jobs.link_all_conditions(spark, scratch, in_place=True).count() == 0


def test_corrections_reach_fact_and_marts(spark, scratch):
    write(spark, scratch, "dim_city", [{"city_id": 1, "city_name": "A", "country": "NP"},
                                       {"city_id": 2, "city_name": "A", "country": "NP"},
                                       {"city_id": 3, "city_name": "B"}])
    write(spark, scratch, "current_weather", [
        staged("A", 0, 5.0, 1), staged("A", 0, 6.0, 2), staged("A", 24, None, 1), staged("A", 48, 9.0, 1),
        staged("B", 0, 9.0, 1, None)])
    write(spark, scratch, "fact_weather_observation", [
        fact("a", 1, 0, 1.0), fact("b", 2, 0, 1.0), fact("c", 1, 24, 4.0), fact("d", 3, 0, 4.0),
        fact("e", 1, None, 4.0)])
    for _ in range(2):
        daily = jobs.apply_corrections(spark, scratch, in_place=True)
        rows = Warehouse(spark, scratch).read("fact_weather_observation").collect()
        assert {r["observation_id"]: r["temperature"] for r in rows} == {
            "a": 6.0, "b": 6.0, "c": None, "d": 4.0, "e": 4.0}
        assert {(r["city_id"], str(r["date"])): r["avg_temperature"] for r in daily.collect()} == {
            (1, "2026-03-01"): 6.0, (2, "2026-03-01"): 6.0, (1, "2026-03-02"): None, (3, "2026-03-01"): 4.0,
            (1, "None"): 4.0}
    # Only the reading that staging itself has replaced still differs.
    assert {r["staging_temperature"] for r in jobs.pending_corrections(spark, scratch).collect()} == {5.0}


def test_merged_cities_keep_observations_and_conditions(spark, scratch):
    write(spark, scratch, "dim_city", [{"city_id": i, "city_name": n, "country": c} for i, n, c in [
        (5, "A", None), (2, "A", None), (7, "A", "NP"), (8, "B", "NP"), (9, "B", "NP")]])
    write(spark, scratch, "fact_weather_observation", [
        fact("b", 5, 0, 1.0), fact("c", 2, 0, 2.0), fact("a", 5, 24, 3.0), fact("u", 5, None, 4.0),
        fact("v", 2, None, 5.0), fact("x", 7, 0, 6.0), fact("y", 7, 0, 7.0), fact("z", 99, 0, 8.0)])
    write(spark, scratch, "bridge_observation_weather", [
        {"observation_id": o, "weather_id": w} for o, w in [
            ("b", 1), ("c", 1), ("c", 2), ("c", 2), ("a", 3), ("x", 1), ("x", 1)]])
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        rows = jobs.merge_duplicate_cities(spark, scratch, in_place=True).collect()
        assert sorted((r["observation_id"], r["city_id"], r["temperature"]) for r in rows) == [
            ("a", 2, 3.0), ("b", 2, 1.0), ("u", 2, 4.0), ("v", 2, 5.0), ("x", 7, 6.0), ("y", 7, 7.0), ("z", 99, 8.0)]
        assert sorted(map(tuple, wh.read("bridge_observation_weather").collect())) == [
            ("a", 3), ("b", 1), ("b", 2), ("x", 1), ("x", 1)]
        assert sorted(r["city_id"] for r in wh.read("dim_city").collect()) == [2, 7, 8]


@pytest.mark.parametrize("points", [0, 1, 4, 200])
def test_climate_groups_are_settled_and_numbered_by_warmth(spark, scratch, points):
    rng = np.random.default_rng(points)
    figures = [(float(t), int(h), float(w)) for t, h, w in zip(
        rng.normal(10, 8, points), rng.integers(20, 99, points), rng.exponential(4, points))]
    rows = [fact("o", i, 0, t) | {"humidity": h, "wind_speed": w} for i, (t, h, w) in enumerate(figures + figures)]
    write(spark, scratch, "fact_weather_observation", [*rows, fact("n", -1, 0, 5.0)])
    got = {r["city_id"]: r for r in climate_groups(Warehouse(spark, scratch).read(
        "fact_weather_observation")).collect()}
    assert sorted(got) == list(range(2 * points))
    if not points:
        return
    group = np.array([got[i]["climate_group"] for i in range(2 * points)])
    assert (group[:points] == group[points:]).all() and set(group) == set(range(1, min(points, 5) + 1))
    x = np.array(figures + figures)
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    centres = np.array([z[group == g].mean(0) for g in range(1, group.max() + 1)])
    far = np.linalg.norm(z[:, None] - centres, axis=2)
    assert (far[np.arange(len(z)), group - 1] <= far.min(1) + 1e-6).mean() >= 0.99
    warmth = [x[group == g, 0].mean() for g in range(1, group.max() + 1)]
    assert warmth == sorted(warmth)


def test_archive_staging_and_marts_are_written_in_place(spark, scratch):
    write(spark, scratch, "weather_payloads", [
        {"payload_id": i, "requested_city": c, "run_hour": NOON, "landed_at": NOON, "source_file": c,
         "layout": "jsonl", "http_status": 200, "body": response(c)} for i, c in enumerate("AB")])
    write(spark, scratch, "dim_city", [{"city_id": 1, "city_name": "A", "country": "NP"}])
    write(spark, scratch, "fact_weather_observation", [fact("old", 1, -24, 4.0)])
    wh = Warehouse(spark, scratch)
    jobs.raw_payload_archive(spark, scratch, in_place=True)
    for _ in range(2):
        jobs.staging_rebuild_from_archive(spark, scratch, in_place=True)
        assert sorted(r["city_name"] for r in wh.read("current_weather").collect()) == ["A", "B"]
    jobs.mart_rebuild(spark, scratch, in_place=True)
    assert [r["avg_temperature"] for r in wh.read("fact_weather_daily").collect()] == [4.0]
    jobs.incremental_daily_refresh(spark, scratch, date(2026, 3, 1), in_place=True)
    assert sorted(r["avg_temperature"] for r in wh.read("fact_weather_daily").collect()) == [1.5, 4.0]
