"""Reports over landed payloads and the city roster.

Payload rows are pre-aggregated per requested city (or hour) before they
meet the roster, so a city polled far more often than the others reaches
the join as a handful of rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.payloads import keep_where


def ingest_run_report(classified: DataFrame) -> DataFrame:
    """Per scheduled run hour: polls, fetch failures, other rejects, loads, defaulted loads."""
    reason = F.col("reject_reason")
    loaded = reason.isNull()
    return classified.groupBy("run_hour").agg(
        F.count(F.lit(1)).alias("polled"),
        F.count(F.when(reason == "fetch_failed", 1)).alias("fetch_failed"),
        F.count(F.when(reason != "fetch_failed", 1)).alias("rejected"),
        F.count(F.when(loaded, 1)).alias("loaded"),
        F.count(F.when(loaded & F.col("defaulted"), 1)).alias("defaulted"))


def roster_name_resolution(roster: DataFrame, loaded: DataFrame) -> DataFrame:
    """Which (name, country) the service returned for each roster entry's requests.

    ``loaded`` holds flattened loadable payloads with their ``requested_city``.
    Entries without any loaded payload get one row with NULL name and country
    and a count of 0.
    """
    per_city = (loaded.groupBy("requested_city", "city_name", "country")
                .agg(F.count(F.lit(1)).alias("n_payloads")))
    joined = roster.select("roster_id", "city").join(
        per_city, roster["city"] == per_city["requested_city"], "left")
    return joined.select("roster_id", "city", "city_name", "country",
                         F.coalesce(F.col("n_payloads"), F.lit(0)).cast("bigint")
                         .alias("n_payloads"))


def duplicate_deliveries(payloads: DataFrame) -> DataFrame:
    """Groups of byte-identical deliveries of one landed file (two copies or more)."""
    key = ["requested_city", "run_hour", "source_file", "body"]
    return (payloads.where(F.col("body").isNotNull()).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"))
            .where(F.col("copies") >= 2))


def stale_roster_cities(roster: DataFrame, classified: DataFrame) -> DataFrame:
    """Roster entries with no load in the 24 hours before the latest run hour.

    The latest run hour is a single scalar read on the driver.
    """
    latest = classified.agg(F.max("run_hour")).first()[0]
    loaded = keep_where(classified, F.col("reject_reason").isNull(), ["requested_city", "run_hour"])
    last_loaded = (loaded.groupBy("requested_city")
                   .agg(F.max("run_hour").alias("last_loaded_run_hour")))
    joined = roster.join(last_loaded, roster["city"] == last_loaded["requested_city"], "left")
    if latest is None:
        return joined.where(F.lit(False)).select("roster_id", "city", "added_at",
                                                  "last_loaded_run_hour")
    cutoff = latest - timedelta(hours=24)
    return (joined.where((F.col("added_at") <= F.lit(latest))
                         & (F.col("last_loaded_run_hour").isNull()
                            | (F.col("last_loaded_run_hour") < F.lit(cutoff))))
            .select("roster_id", "city", "added_at", "last_loaded_run_hour"))


# Reference SQL (DuckDB).

DUPLICATE_DELIVERIES_SQL = """
SELECT requested_city, run_hour, source_file, body, COUNT(*) AS copies,
       MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
FROM weather_payloads WHERE body IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2
"""
