"""Analyses over the star schema: trends, monthly means, rain, comparisons.

All aggregates here are hash aggregates with map-side partial aggregation,
so a city that reports far more often than the others is pre-reduced in
every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timefns import utc_date, utc_hour, utc_month
from skyledger.operators.ranking import dense_rank_desc

# Condition groups (the dimension's ``main``) that count as rain.
RAIN_MAINS = ["Rain", "Drizzle", "Thunderstorm"]


def _timed(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("observation_time").isNotNull())


def historical_trend(daily: DataFrame) -> DataFrame:
    """Least-squares slope of daily mean temperature per city, degrees per day.

    Uses dated days with a mean; the slope is NULL with fewer than two days.
    """
    used = daily.where(F.col("date").isNotNull() & F.col("avg_temperature").isNotNull())
    n = F.count(F.lit(1))
    return (used.groupBy("city_id")
            .agg(F.regr_slope(F.col("avg_temperature"), F.unix_date("date").cast("double"))
                 .alias("slope"),
                 n.alias("n_days"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"))
            .withColumn("slope", F.when(F.col("n_days") >= 2, F.col("slope"))))


def monthly_temperature(fact: DataFrame) -> DataFrame:
    """Mean temperature per city and UTC month over single observations."""
    return (_timed(fact)
            .groupBy("city_id", utc_month(F.col("observation_time")).alias("month"))
            .agg(F.avg("temperature").alias("avg_temperature"),
                 F.count(F.lit(1)).alias("observation_count")))


def rainy_observations(bridge: DataFrame, conditions: DataFrame) -> DataFrame:
    """Distinct observation ids with at least one rain-type condition.

    ``conditions`` is the (small, fixed-size) condition dimension; the caller
    decides whether it is broadcast.
    """
    rainy_ids = conditions.where(F.col("main").isin(RAIN_MAINS)).select("weather_id").distinct()
    return (bridge.join(rainy_ids, "weather_id", "left_semi")
            .select("observation_id").distinct())


def rain_frequency(fact: DataFrame, bridge: DataFrame, conditions: DataFrame) -> DataFrame:
    """Count and share of rainy observations per city and UTC month."""
    rainy = rainy_observations(bridge, conditions).withColumn("_rainy", F.lit(1))
    obs = _timed(fact).select("observation_id", "city_id",
                              utc_month(F.col("observation_time")).alias("month"))
    flagged = obs.join(rainy, "observation_id", "left")
    return (flagged.groupBy("city_id", "month")
            .agg(F.count(F.lit(1)).alias("observation_count"),
                 F.count("_rainy").alias("rainy_count"))
            .withColumn("rainy_share", F.col("rainy_count") / F.col("observation_count")))


def city_comparison(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Per city: means, extremes, counts and a dense warmth rank (1 = warmest)."""
    per_city = fact.groupBy("city_id").agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.min("temp_min").alias("min_temperature"),
        F.max("temp_max").alias("max_temperature"),
        F.count(F.lit(1)).alias("observation_count"))
    named = per_city.join(dim_city.select("city_id", "city_name", "country"), "city_id")
    ranked = dense_rank_desc(named, "avg_temperature", [], "temperature_rank")
    return ranked.select("city_id", "city_name", "country", "avg_temperature", "avg_humidity",
                         "min_temperature", "max_temperature", "observation_count",
                         "temperature_rank")


def monthly_city_ranking(fact: DataFrame) -> DataFrame:
    """Dense rank of cities by monthly mean temperature within each month."""
    monthly = monthly_temperature(fact).where(F.col("avg_temperature").isNotNull())
    ranked = dense_rank_desc(monthly.select("month", "city_id", "avg_temperature"),
                             "avg_temperature", ["month"], "rank")
    return ranked.select("month", "city_id", "avg_temperature", "rank")


def country_daily_summary(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Per country and UTC day: mean temperature, reporting cities, observations.

    Observations are first reduced to one row per city and day (sum and count
    of temperatures, row count), so the join with the city dimension and the
    per-country shuffle carry city-days, not observations.
    """
    per_city_day = (_timed(fact)
                    .groupBy("city_id", utc_date(F.col("observation_time")).alias("date"))
                    .agg(F.sum("temperature").alias("t_sum"),
                         F.count("temperature").alias("t_n"),
                         F.count(F.lit(1)).alias("rows")))
    joined = per_city_day.join(dim_city.select("city_id", "country"), "city_id")
    return (joined.groupBy("country", "date")
            .agg(F.try_divide(F.sum("t_sum"), F.sum("t_n")).alias("avg_temperature"),
                 F.countDistinct("city_id").alias("city_count"),
                 F.sum("rows").alias("observation_count")))


def daily_condition_mix(fact: DataFrame, bridge: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per city, UTC day and condition group: observations under that group.

    Every ``main`` of a condition id's dimension rows counts; an observation
    is counted once per group however often the bridge repeats it.
    """
    mains = conditions.select("weather_id", "main").distinct()
    obs_mains = bridge.join(mains, "weather_id").select("observation_id", "main").distinct()
    obs = _timed(fact).select("observation_id", "city_id",
                              utc_date(F.col("observation_time")).alias("date"))
    return (obs.join(obs_mains, "observation_id")
            .groupBy("city_id", "date", "main")
            .agg(F.count(F.lit(1)).alias("n")))


def daily_hour_coverage(fact: DataFrame) -> DataFrame:
    """Distinct UTC hours with an observation, per city and day."""
    obs = _timed(fact).select("city_id", utc_date(F.col("observation_time")).alias("date"),
                              utc_hour(F.col("observation_time")).alias("hour"))
    return (obs.groupBy("city_id", "date")
            .agg(F.countDistinct("hour").cast("int").alias("hours_covered"),
                 F.count(F.lit(1)).alias("observation_count")))


def approx_city_temperature_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per city and UTC month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is partially aggregated in each task; rank error is about n/accuracy.
    """
    obs = _timed(fact).where(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.9], accuracy)
    return (obs.groupBy("city_id", utc_month(F.col("observation_time")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("city_id", "month", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def approx_distinct_cities_per_day(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate reporting cities (HyperLogLog++) and exact observations per UTC day."""
    obs = _timed(fact).select("city_id", utc_date(F.col("observation_time")).alias("date"))
    return (obs.groupBy("date")
            .agg(F.count(F.lit(1)).alias("observation_count"),
                 F.approx_count_distinct("city_id", rsd).alias("active_cities")))


# Compass sectors of 45 degrees, clockwise from north.
COMPASS_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def wind_direction_mix(fact: DataFrame) -> DataFrame:
    """Per city, UTC month and compass sector: observations and mean wind speed.

    A direction falls in the 45-degree sector centred on its compass point
    (N covers 337.5 to 22.5 degrees).  Observations without a time or a
    direction are left out.
    """
    sector_index = F.pmod(F.floor((F.pmod(F.col("wind_degree"), F.lit(360)) + 22.5) / 45),
                          F.lit(8)).cast("int")
    sectors = F.array(*[F.lit(s) for s in COMPASS_SECTORS])
    obs = (_timed(fact).where(F.col("wind_degree").isNotNull())
           .select("city_id", utc_month(F.col("observation_time")).alias("month"),
                   F.element_at(sectors, sector_index + 1).alias("sector"), "wind_speed"))
    return (obs.groupBy("city_id", "month", "sector")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("wind_speed").alias("avg_wind_speed")))


def monthly_diurnal_range(daily: DataFrame) -> DataFrame:
    """Per city and month: mean daily temperature range (max of temp_max minus
    min of temp_min) over dated days that have both, and the number of days."""
    days = (daily.where(F.col("date").isNotNull() & F.col("min_temperature").isNotNull()
                        & F.col("max_temperature").isNotNull())
            .select("city_id", F.trunc("date", "month").alias("month"),
                    (F.col("max_temperature") - F.col("min_temperature")).alias("range")))
    return (days.groupBy("city_id", "month")
            .agg(F.avg("range").alias("avg_diurnal_range"), F.count(F.lit(1)).alias("n_days")))


# Reference SQL (DuckDB) over tables registered as views under their own names.

_UTC_DATE = "CAST(observation_time AT TIME ZONE 'UTC' AS DATE)"
_UTC_MONTH = f"CAST(date_trunc('month', {_UTC_DATE}) AS DATE)"

HISTORICAL_TREND_SQL = f"""
WITH daily AS (
  SELECT city_id, {_UTC_DATE} AS date, AVG(temperature) AS avg_temperature
  FROM fact_weather_observation GROUP BY 1, 2)
SELECT city_id,
       CASE WHEN COUNT(*) >= 2
            THEN regr_slope(avg_temperature, CAST(date - DATE '1970-01-01' AS DOUBLE)) END AS slope,
       COUNT(*) AS n_days, MIN(date) AS first_date, MAX(date) AS last_date
FROM daily WHERE date IS NOT NULL AND avg_temperature IS NOT NULL
GROUP BY city_id
"""

MONTHLY_TEMPERATURE_SQL = f"""
SELECT city_id, {_UTC_MONTH} AS month, AVG(temperature) AS avg_temperature,
       COUNT(*) AS observation_count
FROM fact_weather_observation WHERE observation_time IS NOT NULL
GROUP BY 1, 2
"""

RAIN_FREQUENCY_SQL = f"""
WITH rainy AS (
  SELECT DISTINCT b.observation_id
  FROM bridge_observation_weather b JOIN dim_weather_condition d ON d.weather_id = b.weather_id
  WHERE d.main IN ('Rain', 'Drizzle', 'Thunderstorm'))
SELECT f.city_id, {_UTC_MONTH} AS month, COUNT(*) AS observation_count,
       COUNT(r.observation_id) AS rainy_count,
       COUNT(r.observation_id) / COUNT(*) AS rainy_share
FROM fact_weather_observation f LEFT JOIN rainy r ON r.observation_id = f.observation_id
WHERE f.observation_time IS NOT NULL
GROUP BY 1, 2
"""

CITY_COMPARISON_SQL = """
WITH per_city AS (
  SELECT city_id, AVG(temperature) AS avg_temperature, AVG(humidity) AS avg_humidity,
         MIN(temp_min) AS min_temperature, MAX(temp_max) AS max_temperature,
         COUNT(*) AS observation_count
  FROM fact_weather_observation GROUP BY city_id)
SELECT p.city_id, c.city_name, c.country, p.avg_temperature, p.avg_humidity,
       p.min_temperature, p.max_temperature, p.observation_count,
       CASE WHEN p.avg_temperature IS NOT NULL THEN CAST(DENSE_RANK() OVER (
         ORDER BY p.avg_temperature DESC NULLS LAST) AS INTEGER) END AS temperature_rank
FROM per_city p JOIN dim_city c ON c.city_id = p.city_id
"""

MONTHLY_CITY_RANKING_SQL = f"""
WITH monthly AS ({MONTHLY_TEMPERATURE_SQL})
SELECT month, city_id, avg_temperature,
       CAST(DENSE_RANK() OVER (PARTITION BY month ORDER BY avg_temperature DESC) AS INTEGER) AS rank
FROM monthly WHERE avg_temperature IS NOT NULL
"""

COUNTRY_DAILY_SUMMARY_SQL = f"""
SELECT c.country, CAST(f.observation_time AT TIME ZONE 'UTC' AS DATE) AS date,
       AVG(f.temperature) AS avg_temperature, COUNT(DISTINCT f.city_id) AS city_count,
       COUNT(*) AS observation_count
FROM fact_weather_observation f JOIN dim_city c ON c.city_id = f.city_id
WHERE f.observation_time IS NOT NULL
GROUP BY 1, 2
"""

DAILY_CONDITION_MIX_SQL = f"""
WITH obs_mains AS (
  SELECT DISTINCT b.observation_id, d.main
  FROM bridge_observation_weather b JOIN dim_weather_condition d ON d.weather_id = b.weather_id)
SELECT f.city_id, CAST(f.observation_time AT TIME ZONE 'UTC' AS DATE) AS date, m.main,
       COUNT(*) AS n
FROM fact_weather_observation f JOIN obs_mains m ON m.observation_id = f.observation_id
WHERE f.observation_time IS NOT NULL
GROUP BY 1, 2, 3
"""

DAILY_HOUR_COVERAGE_SQL = f"""
SELECT city_id, {_UTC_DATE} AS date,
       CAST(COUNT(DISTINCT hour(observation_time AT TIME ZONE 'UTC')) AS INTEGER) AS hours_covered,
       COUNT(*) AS observation_count
FROM fact_weather_observation WHERE observation_time IS NOT NULL
GROUP BY 1, 2
"""

WIND_DIRECTION_MIX_SQL = f"""
SELECT city_id, {_UTC_MONTH} AS month,
       (['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'])[
         CAST(((floor((((wind_degree % 360) + 360) % 360 + 22.5) / 45) % 8) + 8) % 8 AS INTEGER) + 1]
         AS sector,
       COUNT(*) AS n, AVG(wind_speed) AS avg_wind_speed
FROM fact_weather_observation
WHERE observation_time IS NOT NULL AND wind_degree IS NOT NULL
GROUP BY 1, 2, 3
"""

MONTHLY_DIURNAL_RANGE_SQL = f"""
WITH daily AS (
  SELECT city_id, {_UTC_DATE} AS date, MIN(temp_min) AS lo, MAX(temp_max) AS hi
  FROM fact_weather_observation GROUP BY 1, 2)
SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month,
       AVG(hi - lo) AS avg_diurnal_range, COUNT(*) AS n_days
FROM daily WHERE date IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL
GROUP BY 1, 2
"""
