"""Repairs of a loaded star schema: late corrections and cities with several ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import CITY_KEY, FACT_MEASURES, FACT_WEATHER_OBSERVATION

OBSERVATION = ["city_id", "observation_time"]


def staged_measures(staging: DataFrame, dim_city: DataFrame) -> DataFrame:
    """The latest ingested measures of every staged observation, as struct ``staged``.

    A city with several ids has its measures under each of them.
    """
    rows = (staging.where(F.col("observation_time").isNotNull())
            .join(dim_city.select("city_id", *CITY_KEY), CITY_KEY))
    latest = F.max(F.struct("ingestion_timestamp", F.struct(*FACT_MEASURES).alias("staged")))
    return rows.groupBy(*OBSERVATION).agg(latest["staged"].alias("staged"))


def correct_facts(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """The fact with staged measures where there are any, and whether a row is ``corrected``."""
    found = F.col("staged").isNotNull()
    differs = reduce(lambda a, b: a | b, [~F.col(m).eqNullSafe(F.col(f"staged.{m}")) for m in FACT_MEASURES])
    return fact.join(staged, OBSERVATION, "left").select(
        "observation_id", *OBSERVATION,
        *[F.when(found, F.col(f"staged.{m}")).otherwise(F.col(m)).alias(m) for m in FACT_MEASURES],
        (found & differs).alias("corrected"))


def city_merges(dim_city: DataFrame) -> DataFrame:
    """(city_id, kept_id) of every id of the cities that have several; the smallest is kept."""
    several = (dim_city.groupBy(*CITY_KEY).agg(F.min("city_id").alias("kept_id"), F.max("city_id").alias("last"))
               .where("kept_id < last"))
    city, other = dim_city.alias("c"), several.alias("s")
    same = reduce(lambda a, b: a & b, [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in CITY_KEY])
    return city.join(other, same).select("c.city_id", "s.kept_id")


def merged_facts(fact: DataFrame, merges: DataFrame) -> DataFrame:
    """Facts of merged cities under the kept id, with the id of the observation that stays in their place.

    Of several facts with one observation time the smallest observation_id
    stays; facts without a time all stay.
    """
    rows = fact.join(merges, "city_id").withColumn("old_city_id", F.col("city_id")).withColumn(
        "city_id", F.col("kept_id")).drop("kept_id")
    timed = rows.where(F.col("observation_time").isNotNull())
    first = timed.groupBy(*OBSERVATION).agg(F.min("observation_id").alias("stays"))
    return timed.join(first, OBSERVATION).unionByName(
        rows.where(F.col("observation_time").isNull()).withColumn("stays", F.col("observation_id"))).select(
        *FACT_WEATHER_OBSERVATION.names, "old_city_id", "stays")


def moved_pairs(bridge: DataFrame, merged: DataFrame) -> DataFrame:
    """The bridge with the pairs of dropped observations pointing to those that stay.

    A moved pair that the observation has already is left out; others keep
    their copies.
    """
    dropped = merged.where("stays != observation_id").select("observation_id", "stays")
    moved = (bridge.join(dropped, "observation_id").select(F.col("stays").alias("observation_id"), "weather_id")
             .distinct())
    return (bridge.join(dropped, "observation_id", "left_anti")
            .unionByName(moved.join(bridge, ["observation_id", "weather_id"], "left_anti")))
