"""Catching up a warehouse on responses that landed over several days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.timefns import on_utc_days, utc_date
from skyledger.operators import staging, warehouse
from skyledger.operators.payloads import loaded_rows, named_conditions
from skyledger.plans.ingest import accept_payloads
from skyledger.plans.refresh import STAR_TABLES, load_rows, observation_dates, refresh_marts
from skyledger.session import configure_session
from skyledger.sources.tables import Warehouse, materialize


def catch_up(spark: SparkSession, payloads: DataFrame, root: str) -> dict[date, tuple[int, int]]:
    """Bring the warehouse at ``root`` to where ingesting and refreshing day by day would leave it.

    The responses that landed on a UTC day are merged into staging, then the
    warehouse is refreshed for that day, from the tables as the day before left
    them.  An observation therefore keeps the measures it was first loaded with
    when a later day corrects it in staging.  Returns how many responses each
    day inserted into staging and how many updated it.

    All days are worked out at once, from the states that each staged row goes
    through: the stored tables are read and joined once, however many days
    there are.  Staging is written after the star schema, so a run that stopped
    still finds the states it needs and is simply started again.
    """
    configure_session(spark)
    wh = Warehouse(spark, root)
    batch = materialize(loaded_rows(accept_payloads(wh, payloads)))
    days = sorted(r[0] for r in payloads.select(utc_date(F.col("landed_at"))).distinct().collect())
    if not days:
        return {}
    for name in ["current_weather", *STAR_TABLES]:
        wh.ensure(name)
    dates = observation_dates(batch)
    touched = wh.read("current_weather", dates)
    batch = staging.fresh_rows(touched, batch)
    history = materialize(staging.staging_history(touched, batch))
    on_dates = F.coalesce(on_utc_days(F.col("observation_time"), [d for d in dates if d is not None]),
                          F.lit(None in dates))
    states = history.unionByName(staging.unchanged(wh.read("current_weather").where(~on_dates)))

    ingested = F.col("ingestion_timestamp")
    merged = dict(batch.groupBy(utc_date(ingested)).count().collect())
    added = dict(history.where("added").groupBy("since").count().collect())
    held = F.col("until").isNull() | (F.col("until") > utc_date(ingested))
    day_rows = materialize(states.where(on_utc_days(ingested, days) & held))
    # What was stored before counts as seen on the first day, unless that day replaced it.
    first = F.lit(days[0])
    seen = (states.where(F.col("until").isNull() | (F.col("until") > first))
            .withColumn("since", F.coalesce("since", first)))
    loaded = load_rows(wh, day_rows, warehouse.new_conditions(
        wh.read("dim_weather_condition"), seen, ("since", "ingestion_timestamp")), first_day=True)
    wh.write_dates("current_weather", history.where("until IS NULL"))
    refresh_marts(wh, loaded)
    return {day: (added.get(day, 0), merged.get(day, 0) - added.get(day, 0)) for day in days}


def link_all_conditions(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Link stored observations to every condition that their response names, not only the first.

    Staging keeps one condition per observation, so the others are read from the
    responses again.  Returns the pairs that the bridge gained; a second run
    adds none.
    """
    configure_session(spark)
    wh = Warehouse(spark, root)
    named = materialize(named_conditions(payloads))
    wh.append("dim_weather_condition",
              materialize(warehouse.new_conditions(wh.read("dim_weather_condition"), named)))
    dates = [r[0] for r in named.select(utc_date(F.col("observation_time"))).distinct().collect()]
    pairs = materialize(warehouse.new_bridge_pairs(
        wh.read("bridge_observation_weather"), named, wh.read("dim_city"),
        wh.read("fact_weather_observation", dates), None))
    wh.append("bridge_observation_weather", pairs)
    return pairs
