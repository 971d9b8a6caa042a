"""Merges, writes and pipelines, checked against brute force and round trips."""

import json
import pathlib
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import payloads as PL
from skyledger.plans import refresh as R
from skyledger.schemas import (CURRENT_WEATHER, FACT_WEATHER_DAILY, STAGING_COLUMNS, STAGING_KEPT,
                               STAGING_KEY, WEATHER_PAYLOADS)
from skyledger.sources import snapshot as S
from skyledger.sources.tables import Warehouse, bootstrap_warehouse

from .conftest import data_dir
from .oracle import normalise

DAY = date(2026, 6, 25)


def apply_one_by_one(target_rows, batch_rows):
    """Merge rows one at a time, as a single-row MERGE statement would."""
    table = [dict(r) for r in target_rows]
    inserts = updates = 0
    for row in sorted(batch_rows, key=lambda r: (r["ingestion_timestamp"], r["payload_id"])):
        key = (row["city_name"], row["observation_time"])
        hits = [] if None in key else [t for t in table
                                       if (t["city_name"], t["observation_time"]) == key]
        if hits:
            updates += 1
            for t in hits:
                for c in STAGING_COLUMNS:
                    if c not in STAGING_KEY and c not in STAGING_KEPT:
                        t[c] = row[c]
        else:
            inserts += 1
            table.append({c: row[c] for c in STAGING_COLUMNS})
    return table, inserts, updates


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_equals_row_by_row_merge(spark, scale):
    folder = data_dir(scale)
    target = spark.read.schema(CURRENT_WEATHER).parquet(f"{folder}/current_weather.parquet")
    payloads = spark.read.schema(WEATHER_PAYLOADS).parquet(f"{folder}/weather_payloads.parquet")
    batch = PL.flatten_payloads(payloads)
    want, ins, upd = apply_one_by_one([r.asDict() for r in target.collect()],
                                      [r.asDict() for r in batch.collect()])
    got = jobs.staging_upsert(spark, folder).collect()
    assert normalise([tuple(r) for r in got]) == normalise(
        [tuple(r[c] for c in STAGING_COLUMNS) for r in want])
    counts = {r["action"]: r["n"] for r in jobs.merge_counts(spark, folder).collect()}
    assert counts == {"insert": ins, "update": upd}


def test_snapshot_lines_round_trip(spark, scratch):
    folder = data_dir("sf0.001")
    payloads = spark.read.schema(WEATHER_PAYLOADS).parquet(f"{folder}/weather_payloads.parquet")
    lines = S.snapshot_lines(payloads)
    written = S.write_snapshots(lines, f"{scratch}/snap").collect()
    bodies = {r["payload_id"]: r["body"] for r in payloads.collect()}
    rows = lines.collect()
    assert rows
    for r in rows:
        assert "\n" not in r["line"]
        assert json.loads(r["line"]) == json.loads(bodies[r["payload_id"]])
    import os
    names = sorted(os.listdir(f"{scratch}/snap"))
    assert names == sorted(f"weather_raw_{s}.jsonl" for s in {r["stamp"] for r in rows})
    assert sum(w["lines"] for w in written) == len(rows)
    on_disk = []
    for n in names:
        with open(f"{scratch}/snap/{n}") as fh:
            on_disk += [json.loads(x) for x in fh.read().splitlines()]
    assert len(on_disk) == len(rows)


def _tables(wh, names):
    return {n: Counter(normalise([tuple(r) for r in wh.read(n).collect()])) for n in names}


def test_full_backfill_runs_twice_to_same_tables(spark, scratch):
    names = ["current_weather", "dim_city", "dim_weather_condition",
             "fact_weather_observation", "bridge_observation_weather"]
    wh = bootstrap_warehouse(spark, data_dir("sf0.01"), scratch, names)
    once = {r["table_name"]: r["row_count"] for r in R.refresh_warehouse(spark, scratch, None).collect()}
    snap = _tables(wh, names)
    twice = {r["table_name"]: r["row_count"] for r in R.refresh_warehouse(spark, scratch, None).collect()}
    assert once == twice and _tables(wh, names) == snap
    assert isinstance(wh, Warehouse)


def test_refresh_leaves_earlier_months_of_the_marts(spark, scratch):
    """A late day of March changes later rows, but no file of February."""
    wh = Warehouse(spark, scratch)
    days = [date(2026, 1, 5 * i) for i in range(1, 7)] + [
        date(2026, 2, 3), date(2026, 2, 20), date(2026, 3, 9), date(2026, 3, 11), date(2026, 4, 2), None]

    def daily(late):
        rows = [(city, day, float(city * 10 + i)) for city in (1, 2) for i, day in enumerate(days)]
        blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_WEATHER_DAILY[3:]]
        return spark.createDataFrame(rows + late, "city_id long, date date, avg_temperature double").select("*", *blank)

    def files(month):
        return {p.name for t in R.WINDOW_MARTS for p in pathlib.Path(wh.path(t), f"month={month}").iterdir()}

    wh.replace("fact_weather_daily", daily([]), ["date"])
    R.refresh_window_marts(wh, [])
    old = {m: files(m) for m in ("2026-02-01", "2026-03-01", "2026-04-01")}
    late = date(2026, 3, 10)
    wh.replace("fact_weather_daily", daily([(1, late, 99.0)]), ["date"])
    R.refresh_window_marts(wh, [late])
    for name, mart in R.WINDOW_MARTS.items():
        got, want = wh.read(name), mart(wh.read("fact_weather_daily"))
        assert normalise(map(tuple, got.collect())) == normalise(map(tuple, want.select(*got.columns).collect()))
    assert [old[m] == files(m) for m in old] == [True, False, False]


def test_archive_is_the_same_for_classified_payloads(spark):
    folder = data_dir("odd")
    payloads = spark.read.schema(WEATHER_PAYLOADS).parquet(f"{folder}/weather_payloads.parquet")
    raw = sorted(r[0] for r in PL.archivable(payloads).select("payload_id").collect())
    classified = PL.archivable(PL.classify_payloads(payloads)).select("payload_id")
    assert raw and sorted(r[0] for r in classified.collect()) == raw
