"""Landed raw files, the run log, rainfall and daylight, on rows made up for the tests."""

import json
import os
from datetime import datetime, timedelta

from skyledger import jobs
from skyledger.operators.climate import daily_rainfall, daylight_by_city_day
from skyledger.operators.payloads import flatten_payloads
from skyledger.schemas import CURRENT_WEATHER, LANDED_FILES, WEATHER_PAYLOADS
from skyledger.sources.tables import Warehouse
from skyledger.streaming.ingest import start_ingest_stream

NOON = datetime(2026, 3, 1, 12)


def response(name, minutes=0, **extra):
    at = int((NOON + timedelta(minutes=minutes)).timestamp())
    return json.dumps({
        "name": name, "dt": at, "timezone": 0, "visibility": 9000, "coord": {"lat": 1.5, "lon": 2.5},
        "sys": {"country": "NP", "sunrise": at, "sunset": at + 3600}, "wind": {"speed": 1.5, "deg": 10},
        "main": {"temp": 1.5, "feels_like": 1.5, "temp_min": 1.0, "temp_max": 2.0, "pressure": 1000,
                 "humidity": 50}, "clouds": {"all": 5},
        "weather": [{"id": 800, "main": "Clear", "description": "clear", "icon": "01d"}]} | extra)


FILES = {"weather_Alpha_20260301_12.json": response("Alpha"),
         "weather_raw_20260301_120501.jsonl": response("Beta") + "\r\n\n" + response("Gamma") + "\n{cut",
         "weather_raw_20260301_130000.jsonl": response("Beta", 60), "weather_Cut_20260301_12.json": ""}


def payloads(spark, bodies):
    return spark.createDataFrame(
        [(i, "x", NOON, NOON + timedelta(minutes=m), "f", "jsonl", 200, None, body)
         for i, (m, body) in enumerate(bodies)], WEATHER_PAYLOADS)


def test_landed_files_load_alike_as_table_and_stream(spark, scratch):
    root, landing = f"{scratch}/table", f"{scratch}/landing"
    spark.createDataFrame([(i, name, NOON, text) for i, (name, text) in enumerate(FILES.items())],
                          LANDED_FILES).write.parquet(f"{root}/landed_files.parquet")
    staged = jobs.landed_file_ingest(spark, root, in_place=True)
    want = [("Alpha", 12), ("Beta", 12), ("Beta", 13), ("Gamma", 12)]
    assert sorted((r["city_name"], r["observation_time"].hour) for r in staged.collect()) == want
    wh = Warehouse(spark, root)
    assert sorted((r["city"], r["run_hour"]) for r in wh.read("raw_payload_archive").collect()) == want
    assert [(r["source_file"], r["reject_reason"]) for r in wh.read("rejected_payloads").collect()] == [
        ("weather_raw_20260301_120501.jsonl", "not_json")]

    os.makedirs(landing)
    for part in (list(FILES)[:2], list(FILES)[2:]):
        for name in part:
            with open(f"{landing}/{name}", "w", newline="") as file:
                file.write(FILES[name])
        start_ingest_stream(spark, landing, f"{scratch}/stream", f"{scratch}/progress", refresh=False,
                            raw_files=True).awaitTermination()
    streamed = Warehouse(spark, f"{scratch}/stream").read("current_weather").drop("ingestion_timestamp")
    assert sorted(map(str, streamed.collect())) == sorted(
        map(str, staged.drop("ingestion_timestamp").collect()))


def test_run_log_has_one_row_per_hour(spark, scratch):
    payloads(spark, [(0, response("Alpha")), (5, response("Alpha")), (9, "{cut"), (70, response("Alpha")),
                     (71, response("Beta")), (200, "")]).write.parquet(f"{scratch}/weather_payloads.parquet")
    for _ in range(2):
        log = jobs.ingest_run_log(spark, scratch, in_place=True)
        assert sorted((r["run_start"].hour, r["payloads"], r["inserted"], r["updated"], r["rejected"])
                      for r in log.collect()) == [(12, 3, 1, 1, 1), (13, 2, 1, 1, 0), (15, 1, 0, 0, 1)]


def test_rain_counts_once_an_hour(spark):
    rows = payloads(spark, [(0, response("A", 1, rain={"1h": 9})), (0, response("A", 5, rain={"1h": 0.5})),
                            (1, response("A", 5, rain={"1h": 0.5})), (0, response("A", 60, rain={"1h": 2})),
                            (0, response("A", 120, rain={"1h": "7"})), (0, response("A", 180, rain=None)),
                            (0, response("A", 240))])
    assert [tuple(r)[3:] for r in daily_rainfall(rows).collect()] == [(2.5, 2, 5)]


def test_daylight_tells_polar_days_from_nights(spark):
    def row(city, latitude, month, hours):
        at = datetime(2026, month, 1, 5)
        return {"city_name": city, "latitude": latitude, "observation_time": at, "sunrise": at,
                "sunset": at + timedelta(hours=hours)}

    rows = [row("north", 70.0, 6, 0), row("winter", 70.0, 3, 0), row("south", -70.0, 3, 0),
            row("known", 70.0, 6, 20), row("known", 70.0, 6, 0), row("unknown", 50.0, 6, 0),
            row(None, 1.0, 6, 5)]
    staged = spark.createDataFrame([tuple(r.get(c) for c in CURRENT_WEATHER.names) for r in rows],
                                   CURRENT_WEATHER)
    got = {r["city_name"]: (r["daylight_hours"], r["polar"]) for r in daylight_by_city_day(staged).collect()}
    assert got == {"north": (24.0, "day"), "winter": (0.0, "night"), "south": (24.0, "day"),
                   "known": (20.0, None), "unknown": (None, None)}
