"""Runnable jobs: each takes a session and a warehouse folder and returns a DataFrame.

The folder holds one Parquet table per name (``{root}/{name}.parquet``).
Jobs that load one ingestion day take ``day``; when it is None the day is
the one after the latest observation date already in the fact, i.e. the
first day the warehouse has not loaded yet.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.timefns import utc_date
from skyledger.operators import (analytics, climate, grouping, marts, neighbours, quality, reports, series,
                                 staging, warehouse)
from skyledger.operators import payloads as payload_ops
from skyledger.operators.joins import bounded_broadcast
from skyledger.plans import catch_up as catch_up_plan
from skyledger.plans import ingest as ingest_plan
from skyledger.plans import refresh as refresh_plan
from skyledger.plans import repair as repair_plan
from skyledger.session import configure_session, work_path
from skyledger.sources import archive as archive_src
from skyledger.sources import snapshot as snapshot_src
from skyledger.sources.landing import landed_payloads
from skyledger.sources.tables import Warehouse, bootstrap_warehouse, materialize, spread


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    configure_session(spark)
    return Warehouse(spark, root)


def next_load_day(wh: Warehouse) -> date:
    """The day after the latest UTC observation date in the fact."""
    last = (wh.read("fact_weather_observation")
            .agg(F.max(utc_date(F.col("observation_time")))).first()[0])
    if last is None:
        raise ValueError("the fact holds no dated observation; pass day explicitly")
    return last + timedelta(days=1)


def _day(wh: Warehouse, day: date | None) -> date:
    return day if day is not None else next_load_day(wh)


def _conditions(wh: Warehouse) -> DataFrame:
    # The condition dimension has a fixed size; broadcast it behind a row check.
    return bounded_broadcast(wh.read("dim_weather_condition"))


def _daily(wh: Warehouse) -> DataFrame:
    return marts.daily_summary(wh.read("fact_weather_observation"))


# Marts over the observation fact.

def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city and UTC day: mean/min/max temperature, mean pressure, humidity, wind, cloud and
    visibility, observation count (untimed rows form a NULL-date day)."""
    return _daily(open_warehouse(spark, root))


def rolling_7day(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-row means of daily temperature, humidity and pressure per city (rows, not
    calendar days)."""
    return marts.rolling_7day(_daily(open_warehouse(spark, root)))


def temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Previous row's daily mean and an INCREASING / DECREASING / STABLE label per city and day."""
    return marts.temperature_trend(_daily(open_warehouse(spark, root)))


def temperature_delta(spark: SparkSession, root: str) -> DataFrame:
    """True day-over-day difference of the daily mean."""
    return marts.temperature_delta(_daily(open_warehouse(spark, root)))


def temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean minus the seven-row rolling mean."""
    return marts.temperature_anomaly(_daily(open_warehouse(spark, root)))


def trend_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive warming and cooling days per city."""
    return marts.trend_streaks(_daily(open_warehouse(spark, root)))


def observation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Spans of calendar days without observations between two observed days."""
    return marts.observation_gaps(open_warehouse(spark, root).read("fact_weather_observation"))


def hottest_city_days_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten warmest city-days (distributed top-k)."""
    return marts.hottest_city_days(_daily(open_warehouse(spark, root)), 10)


def dashboard_table(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per city and day: names, daily figures, rolling mean, trend label."""
    wh = open_warehouse(spark, root)
    return marts.dashboard(_daily(wh), wh.read("dim_city"))


# Analyses.

def historical_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope of daily mean temperature per city, degrees per day."""
    return analytics.historical_trend(_daily(open_warehouse(spark, root)))


def hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Temperature, humidity and pressure per city at every full hour, gaps interpolated."""
    return series.hourly_series(open_warehouse(spark, root).read("fact_weather_observation"))


def temperature_spells(spark: SparkSession, root: str) -> DataFrame:
    """Heat waves and cold spells per city, against the city's own usual extremes."""
    return series.temperature_spells(_daily(open_warehouse(spark, root)))


def temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per city one day ahead, with a back-test over the last 28 days."""
    return series.temperature_forecast(_daily(open_warehouse(spark, root)))


def neighbour_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per city beside that of its five nearest cities."""
    wh = open_warehouse(spark, root)
    return neighbours.neighbour_comparison(wh.read("fact_weather_observation"), wh.read("dim_city"))


def monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly temperature per city over single observations."""
    return analytics.monthly_temperature(
        open_warehouse(spark, root).read("fact_weather_observation"))


def rain_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of observations with rain, drizzle or thunderstorm per city and month."""
    wh = open_warehouse(spark, root)
    return analytics.rain_frequency(wh.read("fact_weather_observation"),
                                    wh.read("bridge_observation_weather"), _conditions(wh))


def city_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per city: means, extremes, counts and a dense warmth rank."""
    wh = open_warehouse(spark, root)
    return analytics.city_comparison(wh.read("fact_weather_observation"), wh.read("dim_city"))


def monthly_city_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of cities by monthly mean temperature within each month."""
    return analytics.monthly_city_ranking(
        open_warehouse(spark, root).read("fact_weather_observation"))


def country_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per country and day: mean temperature, reporting cities, observations."""
    wh = open_warehouse(spark, root)
    return analytics.country_daily_summary(wh.read("fact_weather_observation"),
                                           wh.read("dim_city"))


def daily_condition_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day: observations under each condition group."""
    wh = open_warehouse(spark, root)
    return analytics.daily_condition_mix(wh.read("fact_weather_observation"),
                                         wh.read("bridge_observation_weather"), _conditions(wh))


def daily_hour_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day: distinct UTC hours polled."""
    return analytics.daily_hour_coverage(
        open_warehouse(spark, root).read("fact_weather_observation"))


def approx_city_temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile per city and month (mergeable sketch)."""
    return analytics.approx_city_temperature_percentiles(
        open_warehouse(spark, root).read("fact_weather_observation"))


def approx_distinct_cities_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate reporting cities (HyperLogLog++) and exact observations per day."""
    return analytics.approx_distinct_cities_per_day(
        open_warehouse(spark, root).read("fact_weather_observation"))


def wind_direction_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per city, month and compass sector: observations and mean wind speed."""
    return analytics.wind_direction_mix(
        open_warehouse(spark, root).read("fact_weather_observation"))


def monthly_diurnal_range(spark: SparkSession, root: str) -> DataFrame:
    """Per city and month: mean daily temperature range."""
    return analytics.monthly_diurnal_range(_daily(open_warehouse(spark, root)))


def climate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per city: mean temperature, humidity and wind, and which of five climate groups it is in."""
    return grouping.climate_groups(open_warehouse(spark, root).read("fact_weather_observation"))


def daily_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day: millimetres of rain, rainy hours and hours observed."""
    return climate.daily_rainfall(_payloads(open_warehouse(spark, root)))


def daylight_by_city_day(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day: hours of daylight, polar days and nights told apart."""
    wh = open_warehouse(spark, root)
    return climate.daylight_by_city_day(
        wh.read("current_weather").unionByName(wh.read("polar_weather")))


# Audits.

def latest_observation_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Most recent staged observation of every city."""
    return quality.latest_observation_per_city(open_warehouse(spark, root).read("current_weather"))


def dim_city_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys held by more than one city id."""
    return quality.dim_city_duplicates(open_warehouse(spark, root).read("dim_city"))


def condition_variants(spark: SparkSession, root: str) -> DataFrame:
    """Condition ids with more than one (main, description, icon) across dimension and staging."""
    wh = open_warehouse(spark, root)
    return quality.condition_variants(wh.read("dim_weather_condition"), wh.read("current_weather"))


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Fact and bridge rows whose references are missing."""
    wh = open_warehouse(spark, root)
    return quality.referential_integrity(
        wh.read("fact_weather_observation"), wh.read("dim_city"),
        wh.read("bridge_observation_weather"), _conditions(wh))


def bridge_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Each observation-condition pair once, with its copy count."""
    return quality.bridge_deduplicated(
        open_warehouse(spark, root).read("bridge_observation_weather"))


def pending_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Staged observations that differ from the already loaded fact row."""
    wh = open_warehouse(spark, root)
    return quality.pending_corrections(wh.read("current_weather"), wh.read("dim_city"),
                                       wh.read("fact_weather_observation"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows ingested on a later UTC day than observed."""
    return quality.late_arrivals(open_warehouse(spark, root).read("current_weather"))


def staging_fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per ingestion day: staged, loaded, lacking a city, pending."""
    wh = open_warehouse(spark, root)
    return quality.staging_fact_reconciliation(wh.read("current_weather"), wh.read("dim_city"),
                                               wh.read("fact_weather_observation"))


def unloadable_staging_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows that can never reach the fact, with the reason."""
    wh = open_warehouse(spark, root)
    return quality.unloadable_staging_rows(wh.read("current_weather"), wh.read("dim_city"))


# Staging-to-warehouse steps for one processing day.

def ingested_on_day(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """Staging rows ingested on the day."""
    wh = open_warehouse(spark, root)
    return warehouse.ingested_on(wh.read("current_weather"), _day(wh, day))


def city_candidates(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """Distinct city versions staged on the day."""
    wh = open_warehouse(spark, root)
    return warehouse.city_candidates(wh.read("current_weather"), _day(wh, day))


def condition_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct condition variants over all staged rows."""
    return warehouse.condition_candidates(open_warehouse(spark, root).read("current_weather"))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic city and observation keys."""
    return warehouse.surrogate_keys(open_warehouse(spark, root).read("current_weather"))


def city_lookup(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """The day's staged rows with their city ids."""
    wh = open_warehouse(spark, root)
    return warehouse.city_lookup(wh.read("current_weather"), wh.read("dim_city"),
                                 _day(wh, day)).select(
        "city_id", "city_name", "country", "observation_time", "ingestion_timestamp")


def merge_dim_city(spark: SparkSession, root: str, day: date | None = None,
                   in_place: bool = False) -> DataFrame:
    """Merge the day's staged cities into the city dimension, write it, and read it back."""
    src = open_warehouse(spark, root)
    merged = materialize(warehouse.merge_dim_city(src.read("dim_city"), src.read("current_weather"),
                                                  _day(src, day)))
    out = _work_warehouse(spark, root, "merge_dim_city", [], in_place)
    out.replace("dim_city", merged)
    return out.read("dim_city")


def dim_city_changes(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """City rows whose coordinates or time zone the merge overwrites."""
    wh = open_warehouse(spark, root)
    dim = wh.read("dim_city")
    merged = warehouse.merge_dim_city(dim, wh.read("current_weather"), _day(wh, day))
    return warehouse.dim_city_changes(dim, merged)


def merge_dim_condition(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Append new condition ids to the condition dimension and read it back."""
    out = _work_warehouse(spark, root, "merge_dim_condition", ["dim_weather_condition"], in_place)
    staged = open_warehouse(spark, root).read("current_weather")
    out.append("dim_weather_condition", materialize(
        warehouse.new_conditions(out.read("dim_weather_condition"), staged)))
    return out.read("dim_weather_condition")


def _fact_for_day(wh: Warehouse, the_day: date) -> DataFrame:
    """The fact restricted to the observation dates staged on ``the_day``: an
    insert-only load can only collide with facts observed on those dates."""
    day_rows = warehouse.ingested_on(wh.read("current_weather"), the_day)
    dates = [r[0] for r in day_rows.where(F.col("observation_time").isNotNull())
             .select(utc_date(F.col("observation_time"))).distinct().collect()]
    return wh.read("fact_weather_observation", dates)


def fact_load(spark: SparkSession, root: str, day: date | None = None,
              in_place: bool = False) -> DataFrame:
    """Append the day's new observations to the fact; returns them."""
    src = open_warehouse(spark, root)
    the_day = _day(src, day)
    added = materialize(warehouse.new_facts(
        _fact_for_day(src, the_day), src.read("current_weather"), src.read("dim_city"), the_day))
    out = _work_warehouse(spark, root, "fact_load", ["fact_weather_observation"], in_place)
    out.append_dates("fact_weather_observation", added)
    return added


def bridge_load(spark: SparkSession, root: str, day: date | None = None,
                in_place: bool = False) -> DataFrame:
    """Append the day's new observation-condition pairs to the bridge; returns them."""
    src = open_warehouse(spark, root)
    the_day = _day(src, day)
    added = materialize(warehouse.new_bridge_pairs(
        src.read("bridge_observation_weather"), src.read("current_weather"), src.read("dim_city"),
        _fact_for_day(src, the_day), the_day))
    out = _work_warehouse(spark, root, "bridge_load", ["bridge_observation_weather"], in_place)
    out.append("bridge_observation_weather", added)
    return added


# Landed payloads.


WAREHOUSE_TABLES = ["current_weather", "dim_city", "dim_weather_condition",
                    "fact_weather_observation", "bridge_observation_weather"]


def _payloads(wh: Warehouse) -> DataFrame:
    return spread(wh.read("weather_payloads"))


def payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Is each body exactly one JSON object, and how many top-level keys."""
    return payload_ops.payload_parse(_payloads(open_warehouse(spark, root)))


def flatten_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Loadable responses as typed staging rows."""
    return payload_ops.flatten_payloads(_payloads(open_warehouse(spark, root)))


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Unloadable responses with the first failing reason."""
    return payload_ops.rejected_payloads(_payloads(open_warehouse(spark, root)))


def merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Inserted and updated row counts of that merge."""
    wh = open_warehouse(spark, root)
    return staging.merge_counts(wh.read("current_weather"),
                                payload_ops.flatten_payloads(_payloads(wh)))


def ingest_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run hour: polls, fetch failures, rejects, loads, defaulted loads."""
    return reports.ingest_run_report(
        payload_ops.classify_payloads(_payloads(open_warehouse(spark, root))))


def roster_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Which (name, country) the service returned for each roster entry."""
    wh = open_warehouse(spark, root)
    classified = payload_ops.classify_payloads(_payloads(wh))
    loaded = payload_ops.keep_where(classified, F.col("reject_reason").isNull(),
                                    ["requested_city", "city_name", "country"])
    return reports.roster_name_resolution(wh.read("city_roster"), loaded)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Byte-identical deliveries of one landed file."""
    return reports.duplicate_deliveries(_payloads(open_warehouse(spark, root)))


def stale_roster_cities(spark: SparkSession, root: str) -> DataFrame:
    """Roster cities without a load in the last 24 polled hours."""
    wh = open_warehouse(spark, root)
    return reports.stale_roster_cities(wh.read("city_roster"),
                                       payload_ops.classify_payloads(_payloads(wh)))


# Jobs that write.  With ``in_place`` they update the tables at ``root``; else they
# leave those alone and work on a copy below the session's checkpoint folder.
# Each returns what it wrote, read back.

def _work_warehouse(spark: SparkSession, root: str, name: str, tables: list[str],
                    in_place: bool = False) -> Warehouse:
    configure_session(spark)
    if in_place:
        return Warehouse(spark, root)
    return bootstrap_warehouse(spark, root, work_path(spark, name), tables)


def staging_upsert(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Merge the loadable payloads into staging, write it, and read it back."""
    src = open_warehouse(spark, root)
    out = _work_warehouse(spark, root, "staging_upsert", ["current_weather"], in_place)
    ingest_plan.merge_into_staging(out, payload_ops.flatten_payloads(_payloads(src)))
    return out.read("current_weather")


def hourly_weather_ingest(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Whole ingestion (archive, quarantine, staging merge, refresh); returns staging."""
    src = open_warehouse(spark, root)
    out = _work_warehouse(spark, root, "hourly_ingest", WAREHOUSE_TABLES, in_place)
    ingest_plan.ingest_payloads(spark, _payloads(src), out.root, refresh=True)
    return out.read("current_weather")


def landed_file_ingest(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Archive, quarantine and merge the responses in landed raw files; returns staging."""
    files = open_warehouse(spark, root).read("landed_files")
    out = _work_warehouse(spark, root, "landed_files", ["current_weather"], in_place)
    ingest_plan.ingest_payloads(spark, spread(landed_payloads(files)), out.root, refresh=False)
    return out.read("current_weather")


def ingest_run_log(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Merge the landed payloads into staging and log what each hourly run did; returns the log.

    All hours are merged at once, which equals one run after another.  A run
    that is already in the log keeps its row.
    """
    src = open_warehouse(spark, root)
    out = _work_warehouse(spark, root, "ingest_run_log", ["current_weather"], in_place)
    for name in ("current_weather", "ingest_run_log"):
        out.ensure(name)
    classified = materialize(payload_ops.classify_payloads(_payloads(src)))
    runs = staging.run_log(out.read("current_weather"), classified)
    known = out.read("ingest_run_log").select("run_start")
    out.append("ingest_run_log", materialize(runs.join(known, "run_start", "left_anti")))
    ingest_plan.merge_into_staging(out, payload_ops.loaded_rows(classified), skip_stored_unkeyed=True)
    return out.read("ingest_run_log")


def warehouse_refresh(spark: SparkSession, root: str, day: date | None = None,
                      in_place: bool = False) -> DataFrame:
    """Refresh for one ingestion day; returns the row count of each written table."""
    src = open_warehouse(spark, root)
    the_day = _day(src, day)
    out = _work_warehouse(spark, root, "warehouse_refresh", WAREHOUSE_TABLES, in_place)
    return refresh_plan.refresh_warehouse(spark, out.root, the_day)


def warehouse_catch_up(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Ingest and refresh day by day for every day on which payloads landed; returns the daily mart."""
    src = open_warehouse(spark, root)
    out = _work_warehouse(spark, root, "catch_up", WAREHOUSE_TABLES, in_place)
    catch_up_plan.catch_up(spark, _payloads(src), out.root)
    return out.read("fact_weather_daily")


def dashboard_changes(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Catch up, then list the dashboard rows that are new or altered since."""
    before = materialize(dashboard_table(spark, root))
    src = open_warehouse(spark, root)
    out = _work_warehouse(spark, root, "dashboard_changes", WAREHOUSE_TABLES, in_place)
    catch_up_plan.catch_up(spark, _payloads(src), out.root)
    return marts.dashboard_changes(before, marts.dashboard(out.read("fact_weather_daily"), out.read("dim_city")))


def link_all_conditions(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Catch up, then link observations to every condition their response names; returns the new pairs."""
    src = open_warehouse(spark, root)
    out = _work_warehouse(spark, root, "all_conditions", WAREHOUSE_TABLES, in_place)
    catch_up_plan.catch_up(spark, _payloads(src), out.root)
    return catch_up_plan.link_all_conditions(spark, _payloads(src), out.root)


def apply_corrections(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Give loaded observations their corrected staged measures; returns the daily mart."""
    out = _work_warehouse(spark, root, "corrections",
                          ["current_weather", "dim_city", "fact_weather_observation"], in_place)
    repair_plan.apply_corrections(spark, out.root)
    return out.read("fact_weather_daily")


def merge_duplicate_cities(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Gather cities that have several ids under one of them; returns the repaired fact."""
    out = _work_warehouse(spark, root, "merge_cities",
                          ["dim_city", "fact_weather_observation", "bridge_observation_weather"], in_place)
    repair_plan.merge_duplicate_cities(spark, out.root)
    return out.read("fact_weather_observation")


def full_history_backfill(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Refresh over every staged row whatever its ingestion day; returns row counts."""
    out = _work_warehouse(spark, root, "backfill", WAREHOUSE_TABLES, in_place)
    return refresh_plan.refresh_warehouse(spark, out.root, None)


def mart_rebuild(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Rebuild the three marts from the fact; returns their row counts."""
    src = open_warehouse(spark, root)
    out = _work_warehouse(spark, root, "mart_rebuild", [], in_place)
    refresh_plan.rebuild_marts(out, src.read("fact_weather_observation"))
    return refresh_plan.table_counts(out, refresh_plan.MART_TABLES)


def incremental_daily_refresh(spark: SparkSession, root: str, day: date | None = None,
                              in_place: bool = False) -> DataFrame:
    """Fact load for the day, then only the touched daily partitions rewritten."""
    src = open_warehouse(spark, root)
    the_day = _day(src, day)
    out = _work_warehouse(spark, root, "incremental_daily",
                          ["current_weather", "dim_city", "fact_weather_observation"], in_place)
    if not out.exists("fact_weather_daily"):
        out.replace("fact_weather_daily", marts.daily_summary(out.read("fact_weather_observation")),
                    partition_by=["date"], sort_within=["city_id"])
    refresh_plan.load_facts_incrementally(out, the_day)
    return out.read("fact_weather_daily")


def raw_payload_archive(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Archive the landed payloads by requested city, run date and hour; read it back."""
    src = open_warehouse(spark, root)
    path = _work_warehouse(spark, root, "raw_archive", [], in_place).path("raw_payload_archive")
    archive_src.archive_payloads(spark, _payloads(src), path)
    return archive_src.read_archive(spark, path).select("city", "body", "run_date", "run_hour")


def jsonl_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Write JSON-lines snapshot files per landed second; returns (payload_id, line)."""
    lines = snapshot_src.snapshot_lines(_payloads(open_warehouse(spark, root)))
    snapshot_src.write_snapshots(lines, work_path(spark, "snapshots")).collect()
    return lines.select("payload_id", "line")


def staging_rebuild_from_archive(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Rebuild staging from the raw archive alone; returns it.

    In place, the warehouse's own archive is replayed into its staging table,
    which may be lost; else the landed payloads are archived first.
    """
    src = open_warehouse(spark, root)
    out = _work_warehouse(spark, root, "staging_rebuild", [], in_place)
    archive = out.path("raw_payload_archive")
    if not in_place:
        archive_src.archive_payloads(spark, _payloads(src), archive)
    replay = archive_src.archived_payloads(archive_src.read_archive(spark, archive))
    ingest_plan.merge_into_staging(out, payload_ops.flatten_payloads(replay), skip_stored_unkeyed=in_place)
    return out.read("current_weather")
