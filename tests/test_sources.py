"""City fetch with a stub service, and landed files read back."""

import json
import os
from datetime import datetime
from skyledger.sources import fetch as FE
from skyledger.sources import snapshot as S


def stub_fetch(city):
    """A made-up weather service for the test: one city fails, one is unknown."""
    if city == "Broken":
        raise ConnectionError("connection reset")
    if city == "Nowhere":
        return 404, '{"cod": "404", "message": "city not found"}'
    return 200, json.dumps({"name": city.strip(), "sys": {"country": "NP"}})


def test_fetch_skips_only_failing_cities(spark):
    roster = spark.createDataFrame(
        [(1, "Alpha", datetime(2026, 1, 1)), (2, "Broken", datetime(2026, 1, 1)),
         (3, "Nowhere", datetime(2026, 1, 1)), (4, "Alpha", datetime(2026, 1, 2))],
        "roster_id long, city string, added_at timestamp")
    out = {r["requested_city"]: r for r in
           FE.fetch_payloads(roster, stub_fetch, datetime(2026, 3, 1, 6), 2).collect()}
    assert set(out) == {"Alpha", "Broken", "Nowhere"}
    assert out["Alpha"]["http_status"] == 200 and out["Alpha"]["fetch_error"] is None
    assert out["Alpha"]["source_file"] == "weather_Alpha_20260301_06.json"
    assert out["Broken"]["http_status"] is None and "connection reset" in out["Broken"]["fetch_error"]
    assert out["Nowhere"]["http_status"] == 404


def test_request_urls_encode_the_city(spark):
    # The key is a made-up placeholder for the test.
    roster = spark.createDataFrame([("São Paulo", "k-123"), ("Iseyøy", "k-123")],
                                   "city string, api_key string")
    # A made-up endpoint for the test.
    template = "https://weather.example/current?q=%s&appid=%s&units=metric"
    got = {r["city"]: r["request_url"] for r in FE.request_urls(roster, template).collect()}
    assert got["São Paulo"].endswith("?q=S%C3%A3o+Paulo&appid=k-123&units=metric")
    assert "q=Isey%C3%B8y&" in got["Iseyøy"]
