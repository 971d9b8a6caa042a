"""Cities compared with the cities nearest to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.tables import materialize

EARTH_RADIUS_KM = 6371.0
# Edges of the search cells in Earth radii, fine to coarse.  No two cities are further apart than the last.
CELL_EDGES = (1 / 512, 1 / 128, 1 / 32, 1 / 8, 1 / 2, 2.0)
CITY = ["city_name", "country"]


def located_cities(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Mean temperature and place of every city that has both, over all ids of the city."""
    sums = fact.groupBy("city_id").agg(F.sum("temperature").alias("total"), F.count("temperature").alias("n"))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    place = F.min(F.when(placed, F.struct("city_id", "latitude", "longitude"))).alias("place")
    places = dim_city.groupBy(*CITY).agg(place)
    means = (dim_city.select("city_id", *CITY).distinct().join(sums, "city_id").groupBy(*CITY)
             .agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("avg_temperature")))
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"p.{c}")) for c in CITY]
    return (means.alias("m").join(places.alias("p"), same)
            .where("m.avg_temperature IS NOT NULL AND p.place IS NOT NULL")
            .select("m.*", "p.place.latitude", "p.place.longitude"))


def _distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance by the haversine formula, which keeps its precision for near places."""
    h = (F.sin(F.radians(lat_b - lat_a) / 2) ** 2
         + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(F.radians(lon_b - lon_a) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _cell(edge: float, shifted: bool) -> Column:
    """Cell of a place in a grid of cubes through the globe; with ``shifted`` the 27 cells around it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.floor(x / edge) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    if not shifted:
        return F.array(*axes)
    steps = (-1, 0, 1)
    return F.explode(F.array(*[F.array(axes[0] + i, axes[1] + j, axes[2] + k)
                               for i in steps for j in steps for k in steps]))


def nearest_cities(cities: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest other cities of every city: (id, km, avg_temperature), ties by name and country.

    Cities meet only in neighbouring cells of a grid.  Whatever lies within one
    edge of a city is certain to be among them, so a city with k neighbours that
    near is done; the others look again in a coarser grid.  Needs a unique ``id``.
    """
    found, asking = None, cities.select("id", "latitude", "longitude")
    others = cities.select(F.col("id").alias("other_id"), "latitude", "longitude", *CITY, "avg_temperature")
    km = _distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    order = Window.partitionBy("id").orderBy("km", "city_name", F.col("country").asc_nulls_first())
    for edge in CELL_EDGES:
        around = asking.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                               _cell(edge, shifted=True).alias("cell"))
        near = (around.join(others.withColumn("cell", _cell(edge, shifted=False)), "cell")
                .where("id != other_id").withColumn("km", km)
                .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k))
        if edge < CELL_EDGES[-1]:  # an arc is longer than its chord, so this errs on the safe side
            near = near.withColumn("sure", F.count_if(F.col("km") < edge * EARTH_RADIUS_KM).over(Window.partitionBy("id")))
            near = near.where(F.col("sure") == k)
        near = materialize(near.select("id", "km", "avg_temperature"))
        found = near if found is None else found.unionByName(near)
        asking = materialize(asking.join(near.select("id").distinct(), "id", "left_anti"))
        if asking.isEmpty():
            break
    return found


def neighbour_comparison(fact: DataFrame, dim_city: DataFrame, k: int = 5) -> DataFrame:
    """Mean temperature of every city beside that of its k nearest cities.

    Rows of the dimension with one name and country are one city.  Cities without
    coordinates or temperatures are left out; a city without neighbours has NULLs.
    """
    cities = materialize(located_cities(fact, dim_city).withColumn("id", F.monotonically_increasing_id()))
    around = nearest_cities(cities, k).groupBy("id").agg(
        F.avg("avg_temperature").alias("neighbour_temperature"), F.max("km").alias("farthest_km"))
    return cities.join(around, "id", "left").select(
        *CITY, "avg_temperature", "neighbour_temperature",
        (F.col("avg_temperature") - F.col("neighbour_temperature")).alias("difference"), "farthest_km")
