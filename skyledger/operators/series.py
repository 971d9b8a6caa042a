"""Time series per city: even hourly values, spells of extreme days and a forecast.

The fact is first reduced to a row per city and hour, or city and day, so a
window never holds more rows than the history has hours, however often a city
reports.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["temperature", "humidity", "pressure"]
LEAST_SPELL = 3  # days
BACKTEST_DAYS = 28
LEAST_HISTORY = 7  # daily means before a forecast


def _on_line(micros: Column, before: Column, after: Column) -> Column:
    """Value at an instant on the line between two (at, value) readings."""
    share = (micros - before["at"]) / (after["at"] - before["at"])
    return before["value"] + (after["value"] - before["value"]) * share


def hourly_series(fact: DataFrame) -> DataFrame:
    """Temperature, humidity and pressure of every city at each full UTC hour of its history.

    A value between two readings lies on the line through them, and is NULL
    before the first and after the last reading of its measure.  Readings of
    one time count as their mean.  ``observations`` counts the fact rows of the
    hour that begins there; 0 marks a gap.
    """
    at = F.unix_micros("observation_time")
    timed = (fact.where(F.col("observation_time").isNotNull()).groupBy("city_id", at.alias("at"))
             .agg(*[F.avg(m).alias(m) for m in MEASURES], F.count("*").alias("n")))
    reading = {m: F.when(F.col(m).isNotNull(), F.struct("at", F.col(m).alias("value"))) for m in MEASURES}
    hours = (timed.groupBy("city_id", F.floor(F.col("at") / 3_600_000_000).alias("hour"))
             .agg(F.sum("n").alias("n"), F.min("at").alias("start"),
                  *[F.min(r).alias(f"first_{m}") for m, r in reading.items()],
                  *[F.max(r).alias(f"last_{m}") for m, r in reading.items()]))

    by_hour = Window.partitionBy("city_id").orderBy("hour")
    past = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    future = by_hour.rowsBetween(1, Window.unboundedFollowing)
    around = hours.select(
        "city_id", "hour", "n", F.min("start").over(Window.partitionBy("city_id")).alias("start"),
        F.coalesce(F.lead("hour").over(by_hour) - 1, "hour").alias("until"),
        *[F.col(f"{end}_{m}") for m in MEASURES for end in ("first", "last")],
        *[F.last(f"last_{m}", ignorenulls=True).over(past).alias(f"past_{m}") for m in MEASURES],
        *[F.first(f"first_{m}", ignorenulls=True).over(future).alias(f"future_{m}") for m in MEASURES])

    # A long gap is filled day by day, so that no array grows with its length.
    filled = (around.withColumn("day", F.explode(F.sequence("hour", "until", F.lit(24))))
              .withColumn("h", F.explode(F.sequence("day", F.least(F.col("day") + 23, "until"))))
              .withColumn("micros", F.col("h") * 3_600_000_000).where("micros >= start"))
    own = F.col("h") == F.col("hour")  # else an hour of the gap behind the readings

    def value(m: str) -> Column:
        first, last, before, after = (F.col(f"{p}_{m}") for p in ("first", "last", "past", "future"))
        before = F.when(own, before).otherwise(F.coalesce(last, before))
        after = F.when(own, F.coalesce(first, after)).otherwise(after)
        return F.when(after["at"] == F.col("micros"), after["value"]).otherwise(
            _on_line(F.col("micros"), before, after)).alias(m)

    return filled.select("city_id", F.timestamp_micros("micros").alias("hour"), *[value(m) for m in MEASURES],
                         F.when(own, F.col("n")).otherwise(0).alias("observations"))


def temperature_spells(daily: DataFrame) -> DataFrame:
    """Heat waves and cold spells: runs of three or more calendar days beyond a city's usual extremes.

    A day is hot if its maximum exceeds the value that 90% of the city's daily
    maxima keep to, cold if its minimum is below the value that 10% of its daily
    minima keep to.  A day without a row or value ends a spell.
    """
    def usual(column: str, share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column}) OVER (PARTITION BY city_id)")

    days = daily.where(F.col("date").isNotNull()).select(
        "city_id", "date", "max_temperature", "min_temperature",
        usual("max_temperature", 0.9).alias("warm"), usual("min_temperature", 0.1).alias("cool"))
    hot = F.when(F.col("max_temperature") > F.col("warm"),
                 F.struct(F.lit("hot").alias("kind"), F.col("max_temperature").alias("extreme")))
    cold = F.when(F.col("min_temperature") < F.col("cool"),
                  F.struct(F.lit("cold").alias("kind"), F.col("min_temperature").alias("extreme")))
    extremes = days.select("city_id", "date", F.explode(F.array_compact(F.array(hot, cold))).alias("x")).select(
        "city_id", "date", "x.*")
    place = F.row_number().over(Window.partitionBy("city_id", "kind").orderBy("date"))
    warmest, coldest = F.max("extreme"), F.min("extreme")
    return (extremes.withColumn("run", F.date_sub("date", place))
            .groupBy("city_id", "kind", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count("*").cast("int").alias("days"),
                 F.when(F.col("kind") == "hot", warmest).otherwise(coldest).alias("extreme_temperature"))
            .where(F.col("days") >= LEAST_SPELL).drop("run"))


def temperature_forecast(daily: DataFrame) -> DataFrame:
    """Each city's daily mean temperature one day ahead, and what would have been forecast for the
    28 days before.

    A forecast is the level of the last one and two weeks, moved on by a quarter
    of the difference between the last two and the last four weeks; spans count
    days with a mean.  Nothing measured on the date itself or later has an
    influence.  ``avg_temperature`` is NULL for the day ahead.
    """
    means = (daily.where("date IS NOT NULL AND avg_temperature IS NOT NULL")
             .select("city_id", "date", "avg_temperature"))
    last = means.agg(F.max("date")).first()[0]
    if last is None:
        return means.withColumn("predicted_temperature", F.col("avg_temperature"))
    ahead = means.select("city_id").distinct().select(
        "city_id", F.lit(last + timedelta(days=1)).alias("date"), F.lit(None).cast("double").alias("avg_temperature"))

    by_date = Window.partitionBy("city_id").orderBy("date")

    def mean_of(days: int) -> Column:
        return F.avg("avg_temperature").over(by_date.rowsBetween(-days, -1))

    week, fortnight, month = mean_of(7), mean_of(14), mean_of(28)
    earlier = F.count("*").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    return (means.unionByName(ahead)
            .withColumns({"predicted_temperature": (week + fortnight) / 2 + (fortnight - month) / 4,
                          "earlier": earlier})
            .where((F.col("earlier") >= LEAST_HISTORY) & (F.col("date") > F.lit(last - timedelta(days=BACKTEST_DAYS))))
            .drop("earlier"))
