"""Climate groups: cities whose mean temperature, humidity and wind are alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import materialize

FIGURES = {"avg_temperature": "temperature", "avg_humidity": "humidity", "avg_wind_speed": "wind_speed"}
SLACK = 1e-6  # distance by which a city may be nearer to another group's centre
MAY_STRAY = 0.001  # share of cities that may be so when the search ends


def city_figures(fact: DataFrame) -> DataFrame:
    """Mean figures of every city that has all three, and ``point``, the same scaled over the cities."""
    cities = (fact.groupBy("city_id").agg(*[F.avg(c).cast("double").alias(name) for name, c in FIGURES.items()])
              .dropna(subset=list(FIGURES)))
    cities = materialize(cities)
    stats = cities.agg(*[F.struct(F.avg(f), F.stddev_pop(f)).alias(f) for f in FIGURES]).first()
    scaled = [F.lit(0.0) if not stats[f][1] else (F.col(f) - F.lit(stats[f][0])) / F.lit(stats[f][1])
              for f in FIGURES]
    return cities.withColumn("point", F.array(*scaled))


def _distance(centre: list[float]) -> Column:
    return F.sqrt(sum(((F.get("point", i) - F.lit(x)) ** 2 for i, x in enumerate(centre)), F.lit(0.0)))


def _nearest(centres: list[list[float]]) -> Column:
    """(distance, number) of the nearest centre; the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("number"))
                                 for i, c in enumerate(centres)]))


def _farthest(points: DataFrame, centres: list[list[float]]) -> list[float] | None:
    """The point farthest from all centres, None if every point is a centre."""
    best = points.agg(F.max(F.struct(_nearest(centres)["distance"].alias("distance"), "point")).alias("best")).first()
    return list(best["best"]["point"]) if best["best"]["distance"] > 0 else None


def find_centres(points: DataFrame, groups: int, most_turns: int = 500) -> list[list[float]]:
    """Centres (at most ``groups``) that sort the cities into their final groups.

    K-means: every turn moves each centre to the mean of the cities nearest to
    it, and ends when these cities are nearest to the new centre too, but for a
    share of MAY_STRAY.  The search starts from points far from each other; a
    centre that loses its cities starts anew at the point farthest from all.
    Only sums per group leave the executors.
    """
    centres = [list(points.agg(F.min("point")).first()[0])]
    while len(centres) < groups and (point := _farthest(points, centres)):
        centres.append(point)
    total, moved = points.count(), None
    for _ in range(most_turns):
        own = _nearest(centres)["number"]
        if moved:  # the means of the groups around `centres`
            ways = F.array(*[_distance(c) for c in moved])
            strays = F.count_if(F.get(ways, own) > F.array_min(ways) + SLACK)
            if points.agg(strays).first()[0] <= MAY_STRAY * total:
                return centres
            centres = moved
            own = _nearest(centres)["number"]
        means = {r["own"]: list(r)[1:] for r in points.groupBy(own.alias("own")).agg(
            *[F.avg(F.get("point", i)) for i in range(len(FIGURES))]).collect()}
        if len(means) < len(centres):
            kept = list(means.values())
            while len(kept) < len(centres) and (point := _farthest(points, kept)):
                kept.append(point)
            centres, moved = kept, None
        else:
            moved = [means[i] for i in range(len(centres))]
    return centres


def climate_groups(fact: DataFrame, groups: int = 5) -> DataFrame:
    """Sort cities into groups of similar climate, numbered from 1 by rising mean temperature.

    Cities lacking one of the three figures are left out.  With fewer distinct
    points than ``groups`` each has a group of its own.
    """
    cities = city_figures(fact)
    if cities.isEmpty():
        return cities.select("city_id", *FIGURES, F.lit(1).alias("climate_group"))
    centres = find_centres(cities, groups)
    grouped = cities.withColumn("own", _nearest(centres)["number"])
    warmth = grouped.groupBy("own").agg(F.avg("avg_temperature").alias("mean")).collect()
    order = [r["own"] for r in sorted(warmth, key=lambda r: (r["mean"], r["own"]))]
    number = F.array_position(F.array(*[F.lit(i) for i in order]), F.col("own")).cast("int")
    return grouped.select("city_id", *FIGURES, number.alias("climate_group"))
