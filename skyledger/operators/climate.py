"""Rainfall and daylight per city and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timefns import utc_date
from skyledger.operators.payloads import classify_payloads, keep_where

CITY_DAY = ["city_name", "country", "date"]
POLAR_LATITUDE = 66


def daily_rainfall(payloads: DataFrame) -> DataFrame:
    """Millimetres of rain, rainy hours and hours observed per city and UTC day.

    A response tells the rain of the past hour, so only the latest observation
    of each hour counts, however often a city was polled.  Without a number
    for the hour there was no rain.
    """
    loaded = keep_where(
        classify_payloads(payloads),
        F.col("reject_reason").isNull() & F.col("city_name").isNotNull()
        & F.col("observation_time").isNotNull(),
        ["city_name", "country", "observation_time", "landed_at", "payload_id", "body"])
    amount = F.try_variant_get(F.try_parse_json("body"), '$.rain["1h"]', "variant")
    is_number = F.regexp_like(F.schema_of_variant(amount), F.lit("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"))
    rain = F.when(is_number, F.try_variant_get(amount, "$", "double"))
    hour = F.floor(F.unix_seconds("observation_time") / 3600)
    readings = (loaded.withColumn("rain", F.coalesce(rain, F.lit(0.0)))
                .groupBy("city_name", "country", utc_date(F.col("observation_time")).alias("date"),
                         hour.alias("hour"))
                .agg(F.max(F.struct("observation_time", "landed_at", "payload_id", "rain"))["rain"]
                     .alias("rain")))
    return readings.groupBy(*CITY_DAY).agg(
        F.sum("rain").alias("rain_mm"), F.count_if(F.col("rain") > 0).cast("int").alias("rainy_hours"),
        F.count("*").cast("int").alias("hours_observed"))


def daylight_by_city_day(staged: DataFrame) -> DataFrame:
    """Hours between sunrise and sunset per city and UTC day.

    Near the poles a day without both times is a polar day of 24 hours in the
    summer half of the year and a polar night of 0 hours in the other.
    Elsewhere its length is unknown (NULL).
    """
    date = utc_date(F.col("observation_time"))
    hours = (F.unix_micros("sunset") - F.unix_micros("sunrise")) / 3.6e9
    timed = F.coalesce((hours > 0) & (hours <= 24), F.lit(False))
    northern_summer = F.date_format(date, "MMdd").between("0321", "0922")
    summer = F.when(F.col("latitude") > 0, northern_summer).otherwise(~northern_summer)
    polar = F.when(~timed & (F.abs("latitude") > POLAR_LATITUDE),
                   F.when(summer, "day").otherwise("night"))
    daylight = F.when(timed, hours).when(polar == "day", 24.0).when(polar == "night", 0.0)
    best = F.max(F.struct(timed.alias("timed"), "observation_time", "ingestion_timestamp",
                          daylight.alias("daylight_hours"), polar.alias("polar")))
    return (staged.where("city_name IS NOT NULL AND observation_time IS NOT NULL")
            .groupBy("city_name", "country", date.alias("date")).agg(best.alias("best"))
            .select(*CITY_DAY, "best.daylight_hours", "best.polar"))
