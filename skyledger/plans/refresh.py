"""Warehouse refresh: dimensions, fact and bridge for some ingestion days,
then the daily summary and the two marts, from the first date that changed.

Each step writes its table before the next reads it, so the steps exchange
data only through tables, and every intermediate that is written over its
own source is first materialised in the checkpoint folder.  Running a
refresh twice for the same days changes nothing: the dimensions merge, the
fact and bridge only gain rows they lack, and the marts are recomputed.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.timefns import utc_date
from skyledger.operators import marts, warehouse
from skyledger.session import configure_session
from skyledger.sources.tables import Warehouse, materialize, overwrite_partitions

STAR_TABLES = ["dim_city", "dim_weather_condition", "fact_weather_observation",
               "bridge_observation_weather"]
WINDOW_MARTS = {"mart_weather_7day": marts.rolling_7day, "mart_weather_trend": marts.temperature_trend}
MART_TABLES = ["fact_weather_daily", *WINDOW_MARTS]


def table_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    """(table_name, row_count) of written tables, read back from storage."""
    parts = [wh.read(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


def observation_dates(rows: DataFrame) -> list:
    """Distinct UTC observation dates of staged rows."""
    return [r[0] for r in rows.select(utc_date(F.col("observation_time"))).distinct().collect()]


def load_star(wh: Warehouse, days) -> list[date]:
    """Merge the staged rows of ``days`` (None: all rows) into the star schema;
    returns the observation dates of those rows."""
    staging = wh.read("current_weather")
    day_rows = materialize(warehouse.ingested_on(staging, days))
    return load_rows(wh, day_rows, warehouse.new_conditions(wh.read("dim_weather_condition"), staging))


def load_rows(wh: Warehouse, day_rows: DataFrame, conditions: DataFrame, first_day: bool = False) -> list[date]:
    """Merge staged rows and new ``conditions`` into the star schema; returns the
    rows' observation dates.  ``first_day`` is that of ``new_facts``."""
    dim_city = materialize(warehouse.merge_dim_city(wh.read("dim_city"), day_rows, None))
    wh.replace("dim_city", dim_city)

    # Appends may read the table they extend: new files only become visible
    # when the write commits, so a retried task sees the same input.
    wh.append("dim_weather_condition", conditions)

    dim_city = wh.read("dim_city")
    dates = [d for d in observation_dates(day_rows) if d is not None]
    fact_days = wh.read("fact_weather_observation", dates)
    wh.append_dates("fact_weather_observation",
                    materialize(warehouse.new_facts(fact_days, day_rows, dim_city, None, first_day)))

    fact_days = wh.read("fact_weather_observation", dates)
    wh.append("bridge_observation_weather", warehouse.new_bridge_pairs(
        wh.read("bridge_observation_weather"), day_rows, dim_city, fact_days, None))
    return dates


def rebuild_window_marts(wh: Warehouse) -> None:
    """Replace the rolling and trend marts from the stored daily summary
    (one row per city and day, far smaller than the fact)."""
    daily = wh.read("fact_weather_daily")
    for name, mart in WINDOW_MARTS.items():
        wh.replace_months(name, mart(daily))


def refresh_window_marts(wh: Warehouse, dates: list[date]) -> None:
    """Recompute the rolling and trend marts from the month of the first of ``dates`` on.

    A changed day alters rows of its city on later dates only.  Each city's last
    six rows before that month complete its first windows; what is stored for
    earlier months stays as it is.  A mart without months is rebuilt whole.
    """
    if not all(wh.has_months(name) for name in WINDOW_MARTS):
        rebuild_window_marts(wh)
    elif dates:
        start = min(dates).replace(day=1)
        daily = marts.rows_from(wh.read("fact_weather_daily"), start)
        for name, mart in WINDOW_MARTS.items():
            wh.write_months(name, mart(daily).where(F.col("date") >= F.lit(start)))


def rebuild_marts(wh: Warehouse, fact: DataFrame | None = None) -> None:
    """Replace the daily summary (partitioned by date, clustered by city) and
    the rolling and trend marts, all from the whole fact."""
    fact = fact if fact is not None else wh.read("fact_weather_observation")
    wh.replace("fact_weather_daily", marts.daily_summary(fact),
               partition_by=["date"], sort_within=["city_id"])
    rebuild_window_marts(wh)


def refresh_warehouse(spark: SparkSession, root: str, days,
                      incremental_marts: bool = True) -> DataFrame:
    """Refresh the warehouse at ``root`` for ingestion ``days`` (a date, a list
    of dates, or None for every staged row); returns the table row counts.

    The fact only gains rows, so once a daily summary exists it is brought up
    to date by rewriting the partitions of the observation dates staged on those
    days, and the window marts from there on; the result is that of the whole
    fact either way.  Without a
    stored summary (or with ``incremental_marts=False``) it is rebuilt from the
    whole fact.
    """
    configure_session(spark)
    wh = Warehouse(spark, root)
    for name in ["current_weather", *STAR_TABLES]:
        wh.ensure(name)
    dates = load_star(wh, days)
    if incremental_marts and days is not None:
        refresh_marts(wh, dates)
    else:
        rebuild_marts(wh)
    return table_counts(wh, STAR_TABLES + MART_TABLES)


def refresh_marts(wh: Warehouse, dates: list[date]) -> None:
    """Bring the marts up to date with the fact's rows of some observation dates."""
    if wh.exists("fact_weather_daily"):
        refresh_daily(wh, dates)
        refresh_window_marts(wh, dates)
    else:
        rebuild_marts(wh)


def refresh_daily(wh: Warehouse, dates: list[date]) -> None:
    """Recompute the stored daily summary of some observation dates from the fact.

    The dates come from staging, not from what the fact just gained, so a
    repeated run also repairs a summary that a stopped run left behind.
    """
    if dates:
        overwrite_partitions(marts.daily_summary(wh.read("fact_weather_observation", dates)),
                             wh.path("fact_weather_daily"), ["date"], ["city_id"])


def refresh_daily_incrementally(wh: Warehouse, new_facts: DataFrame) -> None:
    """Bring the stored daily summary up to date with rows just added to the fact.

    Only the date partitions of the new rows are rewritten; in them, city-days
    without a new row keep their stored values and touched city-days are
    recomputed from all their fact rows.
    """
    touched = new_facts.select("city_id", utc_date(F.col("observation_time")).alias("date")) \
        .distinct()
    dates = [r[0] for r in touched.select("date").distinct().collect()]
    if not dates:
        return
    fact_days = wh.read("fact_weather_observation", dates)
    recomputed = marts.daily_summary(fact_days).join(touched, ["city_id", "date"], "left_semi")
    stored = wh.read("fact_weather_daily").where(F.col("date").isin(dates))
    kept = stored.join(touched, ["city_id", "date"], "left_anti")
    rows = materialize(kept.unionByName(recomputed))
    overwrite_partitions(rows, wh.path("fact_weather_daily"), ["date"], ["city_id"])


def load_facts_incrementally(wh: Warehouse, day: date) -> DataFrame:
    """Fact load for ``day`` followed by the incremental daily refresh; returns
    the rows added to the fact."""
    day_rows = materialize(warehouse.ingested_on(wh.read("current_weather"), day))
    dates = [d for d in observation_dates(day_rows) if d is not None]
    new_facts = materialize(warehouse.new_facts(
        wh.read("fact_weather_observation", dates), day_rows, wh.read("dim_city"), None))
    wh.append_dates("fact_weather_observation", new_facts)
    refresh_daily_incrementally(wh, new_facts)
    return new_facts
