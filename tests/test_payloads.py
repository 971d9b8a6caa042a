"""Payload decoding, validation and flattening."""

import json
from datetime import datetime

import pytest

from skyledger import jobs
from skyledger.operators import payloads as PL
from skyledger.schemas import STAGING_COLUMNS, WEATHER_PAYLOADS

from . import payload_rules
from .conftest import data_dir

# A complete, valid response body; every value is made up for the tests.
BASE = {"name": "Alpha", "dt": 1772344800, "timezone": 20700, "visibility": 8000,
        "coord": {"lat": 27.5, "lon": 85.25},
        "sys": {"country": "NP", "sunrise": 1772325720, "sunset": 1772367540},
        "main": {"temp": 10.0, "feels_like": 9.5, "temp_min": 9.0, "temp_max": 11.0,
                 "pressure": 1013, "sea_level": 1013, "grnd_level": 865, "humidity": 60},
        "wind": {"speed": 2.5, "deg": 180}, "clouds": {"all": 20},
        "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}]}


def variant(change):
    doc = json.loads(json.dumps(BASE))
    change(doc)
    return json.dumps(doc, indent=4)


def _set(path, value):
    def change(doc):
        cur = doc
        *parents, last = path
        for p in parents:
            cur = cur[p]
        cur[last] = value
    return change


def _drop(*paths):
    def change(doc):
        for path in paths:
            cur = doc
            *parents, last = path
            for p in parents:
                cur = cur[p]
            del cur[last]
    return change


CASES = [
    ("base", variant(lambda d: None), None),
    ("extra rain", variant(_set(["rain"], {"1h": 0.5})), None),
    ("no optional", variant(_drop(["main", "sea_level"], ["main", "grnd_level"], ["visibility"])),
     None),
    ("two conditions", variant(lambda d: d["weather"].append(
        {"id": 500, "main": "Rain", "description": "rain", "icon": "10d"})), None),
    ("fractional pressure", variant(_set(["main", "pressure"], 1013.7)), None),
    ("string humidity", variant(_set(["main", "humidity"], "64")), None),
    ("null temp", variant(_set(["main", "temp"], None)), None),
    ("null name", variant(_set(["name"], None)), None),
    ("null dt", variant(_set(["dt"], None)), None),
    ("null visibility", variant(_set(["visibility"], None)), "null_value"),
    ("empty weather", variant(_set(["weather"], [])), "missing_field"),
    ("no wind deg", variant(_drop(["wind", "deg"])), "missing_field"),
    ("no country", variant(_drop(["sys", "country"])), "missing_field"),
    ("not json", "<html>502 Bad Gateway</html>", "not_json"),
    ("truncated", variant(lambda d: None)[:200], "not_json"),
    ("fractional string", variant(_set(["main", "pressure"], "12.5")), "bad_integer"),
    ("boolean integer", variant(_set(["clouds", "all"], True)), "bad_integer"),
    ("milliseconds", variant(_set(["dt"], 1772344800000)), "time_out_of_range"),
    ("huge epoch", variant(_set(["sys", "sunset"], 9999999999999999)), "time_out_of_range"),
    ("repeated key", variant(lambda d: None)[:-2] + ',\n    "name": "alpha"\n}', "not_json"),
    ("NaN", variant(lambda d: None).replace("10.0", "NaN"), "not_json"),
    ("two objects", '{"a": 1} {"b": 2}', "not_json"),
    ("array", "[1, 2]", "not_json"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, "Alpha", datetime(2026, 3, 1, 6), datetime(2026, 3, 1, 6, 5, i), "f.json",
             "indented", 200, None, body) for i, (_, body, _) in enumerate(CASES)]
    rows.append((len(CASES), "Beta", datetime(2026, 3, 1, 6), datetime(2026, 3, 1, 6, 6),
                 "f.json", "indented", None, "timeout", None))
    df = spark.createDataFrame(rows, WEATHER_PAYLOADS)
    return {r["payload_id"]: r for r in PL.classify_payloads(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reject_reason(classified, i):
    name, _, reason = CASES[i]
    assert classified[i]["reject_reason"] == reason, name


def test_failed_fetch_rejected(classified):
    assert classified[len(CASES)]["reject_reason"] == "fetch_failed"


def test_flattened_values(classified):
    base = classified[0]
    assert base["observation_time"] == datetime(2026, 3, 1, 6, 0)
    assert base["sunrise"] == datetime(2026, 3, 1, 0, 42)
    assert base["sunset"] == datetime(2026, 3, 1, 12, 19)
    assert base["ingestion_timestamp"] == datetime(2026, 3, 1, 6, 5, 0)
    by_name = {CASES[i][0]: classified[i] for i in range(len(CASES))}
    assert (by_name["no optional"]["sea_level"], by_name["no optional"]["grnd_level"],
            by_name["no optional"]["visibility"]) == (0, 0, 0)
    assert by_name["no optional"]["defaulted"] and not base["defaulted"]
    assert by_name["two conditions"]["weather_id"] == 800
    assert by_name["fractional pressure"]["pressure"] == 1013
    assert by_name["string humidity"]["humidity"] == 64
    assert by_name["null temp"]["temperature"] is None
    assert by_name["null name"]["city_name"] is None
    assert by_name["null dt"]["observation_time"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_plain_python_rules(spark, scale):
    folder = data_dir(scale)
    payloads = spark.read.schema(WEATHER_PAYLOADS).parquet(f"{folder}/weather_payloads.parquet")
    got = {r["payload_id"]: r for r in PL.classify_payloads(payloads).collect()}
    parsed = {r["payload_id"]: r for r in PL.payload_parse(payloads).collect()}
    mismatches = []
    for p in payloads.collect():
        reason, row = payload_rules.classify(p["http_status"], p["body"])
        g = got[p["payload_id"]]
        doc = payload_rules.strict_object(p["body"])
        if parsed[p["payload_id"]]["is_json"] != (doc is not None):
            mismatches.append((p["payload_id"], "is_json"))
        elif doc is not None and parsed[p["payload_id"]]["top_keys"] != len(doc):
            mismatches.append((p["payload_id"], "top_keys"))
        if g["reject_reason"] != reason:
            mismatches.append((p["payload_id"], g["reject_reason"], reason))
        elif row is not None:
            for col in STAGING_COLUMNS[:-1]:
                if g[col] != row[col]:
                    mismatches.append((p["payload_id"], col, g[col], row[col]))
    assert not mismatches, mismatches[:10]


def test_loaded_and_rejected_partition_the_input(spark):
    folder = data_dir("odd")
    loaded = jobs.flatten_payloads(spark, folder).select("payload_id")
    rejected = jobs.rejected_payloads(spark, folder).select("payload_id")
    everything = spark.read.parquet(f"{folder}/weather_payloads.parquet").select("payload_id")
    assert loaded.intersect(rejected).count() == 0
    assert loaded.union(rejected).exceptAll(everything).count() == 0
    assert everything.exceptAll(loaded.union(rejected)).count() == 0


def test_archivable_is_lenient(spark):
    bodies = ['{"sys": {"country": "NO", "country": "SE"}}', '{"a": NaN, "sys": {"country": null}}',
              '{"sys": {"country": "NO"}, "main": {"temp": 1', '{"sys": {}}']
    rows = [(i, "X", datetime(2026, 3, 1), datetime(2026, 3, 1), "f", "jsonl", 200, None, b)
            for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, WEATHER_PAYLOADS)
    kept = sorted(r[0] for r in PL.archivable(df).select("payload_id").collect())
    assert kept == [0, 1]


def test_payload_parse_counts_top_level_keys(spark):
    rows = [(0, "X", None, datetime(2026, 3, 1), "f", "indented", 200, None,
             '{\n  "a": 1,\n  "b": {"c": 2}\n}\n'),
            (1, "X", None, datetime(2026, 3, 1), "f", "jsonl", 200, None, '{"a":1,"b":{"c":2}}')]
    out = {r["payload_id"]: r for r in PL.payload_parse(
        spark.createDataFrame(rows, WEATHER_PAYLOADS)).collect()}
    assert out[0]["is_json"] and out[1]["is_json"]
    assert out[0]["top_keys"] == out[1]["top_keys"] == 2
