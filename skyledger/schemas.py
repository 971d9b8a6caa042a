"""Declared schemas of every table the warehouse reads or writes.

Schemas are always given explicitly; nothing is inferred from data.
"""

from pyspark.sql import types as T

_S, _D, _L, _I, _TS, _DT = (T.StringType(), T.DoubleType(), T.LongType(),
                            T.IntegerType(), T.TimestampType(), T.DateType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CITY_ROSTER = _struct(("roster_id", _L), ("city", _S), ("added_at", _TS))

WEATHER_PAYLOADS = _struct(
    ("payload_id", _L), ("requested_city", _S), ("run_hour", _TS), ("landed_at", _TS),
    ("source_file", _S), ("layout", _S), ("http_status", _I), ("fetch_error", _S), ("body", _S))

# Staging table, in declared column order.
CURRENT_WEATHER = _struct(
    ("city_name", _S), ("country", _S), ("latitude", _D), ("longitude", _D), ("timezone", _L),
    ("temperature", _D), ("feels_like", _D), ("temp_min", _D), ("temp_max", _D),
    ("pressure", _L), ("sea_level", _L), ("grnd_level", _L), ("humidity", _L),
    ("visibility", _L), ("cloud_percentage", _L), ("wind_speed", _D), ("wind_degree", _L),
    ("weather_id", _L), ("weather_main", _S), ("weather_description", _S), ("weather_icon", _S),
    ("observation_time", _TS), ("sunrise", _TS), ("sunset", _TS), ("ingestion_timestamp", _TS))

STAGING_COLUMNS = CURRENT_WEATHER.names
# Merge key of the staging table.
STAGING_KEY = ["city_name", "observation_time"]
# Columns a staging match keeps from the stored row (besides the key).
STAGING_KEPT = ["country", "latitude", "longitude"]
# Columns a staging match overwrites with the incoming row.
STAGING_UPDATED = [c for c in STAGING_COLUMNS if c not in STAGING_KEY + STAGING_KEPT]

DIM_CITY = _struct(("city_id", _L), ("city_name", _S), ("country", _S), ("latitude", _D),
                   ("longitude", _D), ("timezone", _L))
CITY_KEY = ["city_name", "country"]
CITY_ATTRS = ["latitude", "longitude", "timezone"]

DIM_WEATHER_CONDITION = _struct(("weather_id", _L), ("main", _S), ("description", _S), ("icon", _S))

FACT_WEATHER_OBSERVATION = _struct(
    ("observation_id", _S), ("city_id", _L), ("observation_time", _TS),
    ("temperature", _D), ("feels_like", _D), ("temp_min", _D), ("temp_max", _D),
    ("pressure", _L), ("sea_level", _L), ("grnd_level", _L), ("humidity", _L),
    ("wind_speed", _D), ("wind_degree", _L), ("visibility", _L), ("cloud_percentage", _L))
# Measures copied from staging into the fact.
FACT_MEASURES = FACT_WEATHER_OBSERVATION.names[3:]

BRIDGE_OBSERVATION_WEATHER = _struct(("observation_id", _S), ("weather_id", _L))

FACT_WEATHER_DAILY = _struct(
    ("city_id", _L), ("date", _DT), ("avg_temperature", _D), ("min_temperature", _D),
    ("max_temperature", _D), ("avg_pressure", _D), ("avg_humidity", _D), ("avg_wind_speed", _D),
    ("avg_cloud_percentage", _D), ("avg_visibility", _D), ("observation_count", _L))

MART_WEATHER_7DAY = _struct(
    ("city_id", _L), ("date", _DT), ("rolling_avg_7day_temperature", _D),
    ("rolling_avg_7day_humidity", _D), ("rolling_avg_7day_pressure", _D))

MART_WEATHER_TREND = _struct(
    ("city_id", _L), ("date", _DT), ("avg_temperature", _D), ("previous_day_temperature", _D),
    ("average_temp", _D), ("temperature_change", _D), ("temperature_trend", _S))

# Raw archive: the body per requested city and run hour, with the landing
# time and payload id that let staging be replayed from the archive alone.
RAW_ARCHIVE = _struct(("city", _S), ("body", _S), ("run_date", _DT), ("run_hour", _I),
                      ("landed_at", _TS), ("payload_id", _L))

REJECTS = _struct(("payload_id", _L), ("requested_city", _S), ("run_hour", _TS),
                  ("reject_reason", _S), ("source_file", _S))

INGEST_RUN_LOG = _struct(("run_start", _TS), ("last_landed_at", _TS), ("payloads", _L),
                         ("inserted", _L), ("updated", _L), ("rejected", _L))

LANDED_FILES = _struct(("file_id", _L), ("file_name", _S), ("landed_at", _TS), ("content", _S))

TABLES = {
    "landed_files": LANDED_FILES,
    "polar_weather": CURRENT_WEATHER,
    "city_roster": CITY_ROSTER,
    "weather_payloads": WEATHER_PAYLOADS,
    "current_weather": CURRENT_WEATHER,
    "dim_city": DIM_CITY,
    "dim_weather_condition": DIM_WEATHER_CONDITION,
    "fact_weather_observation": FACT_WEATHER_OBSERVATION,
    "bridge_observation_weather": BRIDGE_OBSERVATION_WEATHER,
    "fact_weather_daily": FACT_WEATHER_DAILY,
    "mart_weather_7day": MART_WEATHER_7DAY,
    "mart_weather_trend": MART_WEATHER_TREND,
    "raw_payload_archive": RAW_ARCHIVE,
    "rejected_payloads": REJECTS,
    "ingest_run_log": INGEST_RUN_LOG,
}
