"""Repairs that rewrite a warehouse: only the dates they touch, then the marts.

A repair that stopped half-way is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skyledger.functions.timefns import utc_date
from skyledger.operators import repair
from skyledger.plans.refresh import rebuild_marts
from skyledger.session import configure_session
from skyledger.sources.tables import Warehouse, materialize


def _dates(rows) -> list:
    return [r[0] for r in rows.select(utc_date(F.col("observation_time"))).distinct().collect()]


def apply_corrections(spark: SparkSession, root: str) -> int:
    """Give loaded observations the measures that staging holds for them; returns how many changed.

    The fact only ever gains rows when it is loaded, so corrections that were
    staged later need this repair.  Keys and the number of rows stay.
    """
    configure_session(spark)
    wh = Warehouse(spark, root)
    staged = materialize(repair.staged_measures(wh.read("current_weather"), wh.read("dim_city")))
    fact = wh.read("fact_weather_observation", _dates(staged))
    found = materialize(repair.correct_facts(fact, staged))
    changed = found.where("corrected")
    dates = _dates(changed)
    if dates:
        wh.write_dates("fact_weather_observation", found.where(utc_date(F.col("observation_time")).isin(dates)))
    rebuild_marts(wh)
    return changed.count()


def merge_duplicate_cities(spark: SparkSession, root: str) -> int:
    """Keep one id of every city that has several; returns how many ids were retired.

    The observations of the others move to it, once for each time, and take
    their weather conditions along.  The dimension is written last: until then
    a repeated run finds the same cities.
    """
    configure_session(spark)
    wh = Warehouse(spark, root)
    merges = materialize(repair.city_merges(wh.read("dim_city")))
    retired = merges.where("city_id != kept_id").select("city_id")
    merged = materialize(repair.merged_facts(wh.read("fact_weather_observation"), merges))
    touched = merged.where("old_city_id != city_id OR stays != observation_id")
    if not touched.isEmpty():
        wh.replace("bridge_observation_weather",
                   materialize(repair.moved_pairs(wh.read("bridge_observation_weather"), merged)))
        fact = wh.read("fact_weather_observation", _dates(touched))
        others = fact.join(merges, "city_id", "left_anti")
        ours = merged.where("stays = observation_id").select(*fact.columns)
        on_dates = ours.join(touched.select(utc_date(F.col("observation_time")).alias("day")).distinct(),
                             utc_date(F.col("observation_time")).eqNullSafe(F.col("day")), "left_semi")
        wh.write_dates("fact_weather_observation", materialize(others.unionByName(on_dates)))
    count = retired.count()
    if count:
        wh.replace("dim_city", materialize(wh.read("dim_city").join(retired, "city_id", "left_anti")))
    rebuild_marts(wh)
    return count
