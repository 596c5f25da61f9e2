"""The nearest stations that have bikes, for riders who find an empty dock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.session import materialize

EARTH_KM = 6371.0
# Side of the first search cells, and how much wider each next search is.
CELL_KM = 0.5
WIDEN = 4


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance on a sphere of radius 6371 km."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(side_km: float) -> list[Column]:
    """The cube, of a grid laid through the globe, that holds a position. Cubes
    have no seam at the date line and don't shrink towards the poles."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(a * EARTH_KM / side_km) for a in axes]


def nearest_stocked_stations(board: DataFrame, k: int = 3, cell_km: float = CELL_KM) -> DataFrame:
    """For each station of ``board`` with a known position, the ``k`` nearest
    other stations that have bikes; ties go to the smaller station_id.

    A station is compared with those in its own and the 26 adjoining cubes. When
    the k-th of them is nearer than a cube's side, none outside can be nearer.
    The other stations search again in wider cubes, up to the whole globe.
    """
    placed = board.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
                         & ~((F.col("lat") == 0) & (F.col("lon") == 0))).select(
        "station_id", "lat", "lon", "num_bikes_available")
    placed = materialize(placed)
    # At one place, a station can need no more than the first k others.
    here = Window.partitionBy("lat", "lon").orderBy("station_id")
    stocked = (placed.where("num_bikes_available > 0").withColumn("_n", F.row_number().over(here))
               .where(F.col("_n") <= k + 1)
               .select(F.col("station_id").alias("near_station_id"), "lat", "lon", "num_bikes_available"))
    by_distance = Window.partitionBy("station_id").orderBy("distance_km", "near_station_id")
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])

    left, found, side = placed.select("station_id", "lat", "lon"), None, cell_km
    while True:
        names = ["_x", "_y", "_z"]
        near = stocked.select("near_station_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
                              "num_bikes_available", *[c.alias(n) for c, n in zip(_cell(side), names)])
        asked = left.select("*", *[c.alias(n) for c, n in zip(_cell(side), names)])
        for name in names:
            asked = asked.withColumn("_step", F.explode(steps)).withColumn(name, F.col(name) + F.col("_step"))
        ranked = (asked.join(near, names).where("station_id <> near_station_id")
                  .withColumn("distance_km", great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")))
                  .withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
                  .select("station_id", "rank", "near_station_id", "num_bikes_available", "distance_km"))
        whole_globe = side >= 2 * EARTH_KM
        ranked = materialize(ranked)
        settled = ranked.where((F.col("rank") == k) & (F.col("distance_km") < side)).select("station_id")
        done = ranked if whole_globe else ranked.join(settled, "station_id", "left_semi")
        found = done if found is None else found.unionByName(done)
        if whole_globe:
            return found
        left = materialize(left.join(settled, "station_id", "left_anti"))
        if left.isEmpty():
            return found
        side *= WIDEN


NEAREST_STOCKED_STATIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY recorded_at DESC, id DESC) AS rn
  FROM station_availability
), b AS (
  SELECT s.station_id, s.lat, s.lon, coalesce(r.num_bikes_available, 0) AS bikes
  FROM stations s LEFT JOIN ranked r ON r.station_id = s.station_id AND r.rn = 1
  WHERE s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180 AND NOT (s.lat = 0 AND s.lon = 0)
), d AS (
  SELECT a.station_id, n.station_id AS near_station_id, n.bikes AS num_bikes_available,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(n.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - a.lon) / 2), 2)))) AS distance_km
  FROM b a JOIN b n ON n.station_id <> a.station_id AND n.bikes > 0
), k AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, near_station_id) AS rank FROM d)
SELECT station_id, CAST(rank AS INTEGER) AS rank, near_station_id, num_bikes_available, distance_km
FROM k WHERE rank <= 3
"""
