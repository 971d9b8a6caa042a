"""Audits of staging and the star schema: duplicates, orphans, pending work.

These answer "what is wrong or late in the warehouse" without changing it.
Lookups against the city dimension first reduce it to distinct natural keys,
so a key held by two ids never multiplies staging rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timefns import utc_date
from skyledger.schemas import CITY_KEY

_MEASURES_CORRECTED = ["temperature", "feels_like", "temp_min", "temp_max", "humidity"]


def latest_observation_per_city(staging: DataFrame) -> DataFrame:
    """Most recent staged observation of every (name, country).

    A group-by with ``max`` over a struct led by (observation time, ingestion
    time) replaces a per-city sort, so a busy city is reduced in every task.
    Remaining ties are broken by the other columns, so output is deterministic.
    """
    cols = ["temperature", "humidity", "weather_main", "weather_description"]
    latest = F.max(F.struct("observation_time", "ingestion_timestamp", *cols)).alias("_v")
    return (staging.where(F.col("city_name").isNotNull() & F.col("observation_time").isNotNull())
            .groupBy(*CITY_KEY).agg(latest)
            .select(*CITY_KEY, "_v.observation_time", "_v.temperature", "_v.humidity",
                    "_v.weather_main", "_v.weather_description", "_v.ingestion_timestamp"))


def dim_city_duplicates(dim_city: DataFrame) -> DataFrame:
    """Natural keys held by more than one city id."""
    return (dim_city.groupBy(*CITY_KEY)
            .agg(F.count(F.lit(1)).alias("n_ids"), F.min("city_id").alias("min_city_id"),
                 F.max("city_id").alias("max_city_id"))
            .where(F.col("n_ids") > 1))


def condition_variants(dim_condition: DataFrame, staging: DataFrame) -> DataFrame:
    """Condition ids carrying more than one (main, description, icon) triple."""
    dim_triples = dim_condition.select("weather_id", "main", "description", "icon")
    staged = staging.select("weather_id", F.col("weather_main").alias("main"),
                            F.col("weather_description").alias("description"),
                            F.col("weather_icon").alias("icon"))
    variants = (dim_triples.unionByName(staged).distinct()
                .groupBy("weather_id").agg(F.count(F.lit(1)).alias("n_variants"))
                .where(F.col("n_variants") > 1))
    in_dim = dim_condition.select("weather_id").distinct().withColumn("in_dimension", F.lit(True))
    return (variants.join(in_dim, "weather_id", "left")
            .select("weather_id", "n_variants",
                    F.coalesce(F.col("in_dimension"), F.lit(False)).alias("in_dimension")))


def referential_integrity(fact: DataFrame, dim_city: DataFrame, bridge: DataFrame,
                          dim_condition: DataFrame) -> DataFrame:
    """Counts of fact and bridge rows whose references are missing."""
    def orphan_count(name, rows, ref, key):
        # Count rows per key first: a key holding many rows reaches the join once.
        per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        return (per_key.join(ref.select(key).distinct(), key, "left_anti")
                .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n"))
                .select(F.lit(name).alias("check_name"), "n"))
    return (orphan_count("fact_without_city", fact, dim_city, "city_id")
            .unionByName(orphan_count("bridge_without_fact", bridge, fact, "observation_id"))
            .unionByName(orphan_count("bridge_without_condition", bridge, dim_condition,
                                      "weather_id")))


def bridge_deduplicated(bridge: DataFrame) -> DataFrame:
    """Each distinct (observation, condition) pair once, with its copy count."""
    return (bridge.groupBy("observation_id", "weather_id")
            .agg(F.count(F.lit(1)).alias("copies")))


def _keyed_staging(staging: DataFrame) -> DataFrame:
    return staging.where(F.col("city_name").isNotNull() & F.col("country").isNotNull()
                         & F.col("observation_time").isNotNull())


def pending_corrections(staging: DataFrame, dim_city: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged observations whose measures differ from the loaded fact row."""
    s = (_keyed_staging(staging).join(dim_city.select("city_id", *CITY_KEY), CITY_KEY)
         .alias("s"))
    f = fact.alias("f")
    joined = s.join(f, (F.col("s.city_id") == F.col("f.city_id"))
                    & (F.col("s.observation_time") == F.col("f.observation_time")))
    differs = None
    for m in _MEASURES_CORRECTED:
        d = ~F.col(f"s.{m}").eqNullSafe(F.col(f"f.{m}"))
        differs = d if differs is None else differs | d
    return joined.where(differs).select(
        "f.observation_id", "f.city_id", "f.observation_time",
        F.col("f.temperature").alias("fact_temperature"),
        F.col("s.temperature").alias("staging_temperature"),
        "s.ingestion_timestamp")


def late_arrivals(staging: DataFrame) -> DataFrame:
    """Staged rows ingested on a later UTC day than observed, per (ingestion, observation) day."""
    days = staging.where(F.col("observation_time").isNotNull()).select(
        utc_date(F.col("ingestion_timestamp")).alias("ingestion_date"),
        utc_date(F.col("observation_time")).alias("observation_date"))
    return (days.where(F.col("observation_date") < F.col("ingestion_date"))
            .groupBy("ingestion_date", "observation_date")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("days_late",
                        F.datediff("ingestion_date", "observation_date").cast("int")))


def _loaded_keys(keys: DataFrame, dim_city: DataFrame, fact: DataFrame) -> DataFrame:
    """Those distinct staged (name, country, time) that some dimension row of
    the key has in the fact.

    The staged keys take their city ids first, so the fact is matched on
    (city_id, observation_time), a key no busy city can overload.
    """
    with_ids = keys.join(dim_city.select("city_id", *CITY_KEY), CITY_KEY)
    return (with_ids.join(fact.select("city_id", "observation_time"),
                          ["city_id", "observation_time"], "left_semi")
            .select(*CITY_KEY, "observation_time").distinct()
            .withColumn("_loaded", F.lit(1)))


def staging_fact_reconciliation(staging: DataFrame, dim_city: DataFrame,
                                fact: DataFrame) -> DataFrame:
    """Per ingestion day: staged, loaded, lacking a city, and still pending rows."""
    rows = _keyed_staging(staging).select(
        *CITY_KEY, "observation_time",
        utc_date(F.col("ingestion_timestamp")).alias("ingestion_date"))
    known = dim_city.select(*CITY_KEY).distinct().withColumn("_known", F.lit(1))
    keys = rows.select(*CITY_KEY, "observation_time").distinct()
    flagged = (rows.join(known, CITY_KEY, "left")
               .join(_loaded_keys(keys, dim_city, fact), [*CITY_KEY, "observation_time"],
                     "left"))
    out = flagged.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count("_loaded").alias("loaded"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unmatched_city"))
    return out.withColumn("pending", F.col("staged") - F.col("loaded") - F.col("unmatched_city"))


def unloadable_staging_rows(staging: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Staged rows that can never reach the fact, with the first applying reason."""
    known = dim_city.select(*CITY_KEY).distinct().withColumn("_known", F.lit(True))
    rows = staging.select(*CITY_KEY, "observation_time", "ingestion_timestamp")
    joined = rows.join(known, CITY_KEY, "left")
    reason = (F.when(F.col("city_name").isNull(), "null_city_name")
              .when(F.col("country").isNull(), "null_country")
              .when(F.col("observation_time").isNull(), "null_observation_time")
              .when(F.col("_known").isNull(), "no_city"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*CITY_KEY, "observation_time", "ingestion_timestamp", "reason"))


# Reference SQL (DuckDB).

LATEST_OBSERVATION_PER_CITY_SQL = """
SELECT city_name, country, observation_time, temperature, humidity, weather_main,
       weather_description, ingestion_timestamp
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY city_name, country
         ORDER BY observation_time DESC, ingestion_timestamp DESC) AS rn
  FROM current_weather WHERE city_name IS NOT NULL AND observation_time IS NOT NULL)
WHERE rn = 1
"""

DIM_CITY_DUPLICATES_SQL = """
SELECT city_name, country, COUNT(*) AS n_ids, MIN(city_id) AS min_city_id, MAX(city_id) AS max_city_id
FROM dim_city GROUP BY city_name, country HAVING COUNT(*) > 1
"""

CONDITION_VARIANTS_SQL = """
WITH triples AS (
  SELECT weather_id, main, description, icon FROM dim_weather_condition
  UNION
  SELECT weather_id, weather_main, weather_description, weather_icon FROM current_weather)
SELECT weather_id, COUNT(*) AS n_variants,
       weather_id IN (SELECT weather_id FROM dim_weather_condition) AS in_dimension
FROM triples GROUP BY weather_id HAVING COUNT(*) > 1
"""

REFERENTIAL_INTEGRITY_SQL = """
SELECT 'fact_without_city' AS check_name, COUNT(*) AS n FROM fact_weather_observation f
WHERE NOT EXISTS (SELECT 1 FROM dim_city c WHERE c.city_id = f.city_id)
UNION ALL
SELECT 'bridge_without_fact', COUNT(*) FROM bridge_observation_weather b
WHERE NOT EXISTS (SELECT 1 FROM fact_weather_observation f WHERE f.observation_id = b.observation_id)
UNION ALL
SELECT 'bridge_without_condition', COUNT(*) FROM bridge_observation_weather b
WHERE NOT EXISTS (SELECT 1 FROM dim_weather_condition d WHERE d.weather_id = b.weather_id)
"""

BRIDGE_DEDUPLICATED_SQL = """
SELECT observation_id, weather_id, COUNT(*) AS copies
FROM bridge_observation_weather GROUP BY 1, 2
"""


LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
         CAST(observation_time AT TIME ZONE 'UTC' AS DATE) AS observation_date
  FROM current_weather WHERE observation_time IS NOT NULL)
SELECT ingestion_date, observation_date, COUNT(*) AS n_rows,
       CAST(ingestion_date - observation_date AS INTEGER) AS days_late
FROM d WHERE observation_date < ingestion_date GROUP BY 1, 2
"""

STAGING_FACT_RECONCILIATION_SQL = """
WITH r AS (
  SELECT *, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS ingestion_date
  FROM current_weather
  WHERE city_name IS NOT NULL AND country IS NOT NULL AND observation_time IS NOT NULL),
flags AS (
  SELECT ingestion_date,
         EXISTS (SELECT 1 FROM dim_city c JOIN fact_weather_observation f ON f.city_id = c.city_id
                 WHERE c.city_name = r.city_name AND c.country = r.country
                   AND f.observation_time = r.observation_time) AS loaded,
         NOT EXISTS (SELECT 1 FROM dim_city c
                     WHERE c.city_name = r.city_name AND c.country = r.country) AS unmatched
  FROM r)
SELECT ingestion_date, COUNT(*) AS staged, COUNT(*) FILTER (WHERE loaded) AS loaded,
       COUNT(*) FILTER (WHERE unmatched) AS unmatched_city,
       COUNT(*) - COUNT(*) FILTER (WHERE loaded) - COUNT(*) FILTER (WHERE unmatched) AS pending
FROM flags GROUP BY ingestion_date
"""

UNLOADABLE_STAGING_ROWS_SQL = """
SELECT city_name, country, observation_time, ingestion_timestamp,
       CASE WHEN city_name IS NULL THEN 'null_city_name'
            WHEN country IS NULL THEN 'null_country'
            WHEN observation_time IS NULL THEN 'null_observation_time'
            ELSE 'no_city' END AS reason
FROM current_weather r
WHERE city_name IS NULL OR country IS NULL OR observation_time IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_city c WHERE c.city_name = r.city_name AND c.country = r.country)
"""
