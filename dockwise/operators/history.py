"""History loads over the availability log: lookbacks, station joins, snapshots.

Every function takes DataFrames and returns a DataFrame. Time bounds are given
by an explicit ``as_of`` instant so that runs are reproducible.

Replayed polls leave identical copies of a reading (same ``id``); history
loads count each reading once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.times import interval, ts_lit
from dockwise.operators.positions import ordered_positions
from dockwise.schemas import OBSERVATION_COLUMNS, READING_COLUMNS, STATION_ATTRIBUTES
from dockwise.session import materialize

DAY = 86400
HOUR = 3600
# Repeated ids up to this number are sent to every executor, which takes it about 150 MB.
MOST_REPEATED = 5_000_000


def _instant(as_of: str | dt.datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else ts_lit(as_of)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct ``id``; rows sharing an id are identical copies.

    Readings with equal station and time but different ids are distinct and
    all stay. Idempotent.
    """
    return readings.dropDuplicates(["id"])


def dedupe_few_copies(readings: DataFrame, most: int = MOST_REPEATED) -> DataFrame:
    """The rows of ``dedupe_readings``, for a large log in which few readings repeat.

    A first job shuffles ids alone and stores those that repeat. Then only the
    rows with such an id are shuffled; all others pass through. The readings are
    scanned three times. With over ``most`` repeated ids, all rows are shuffled.
    """
    repeated = materialize(readings.groupBy("id").count().where("id IS NOT NULL AND count > 1")
                           .select("id", F.lit(True).alias("_copied")))
    if repeated.count() > most:
        return dedupe_readings(readings)
    marked = readings.join(F.broadcast(repeated), "id", "left")
    copied = F.col("_copied").isNotNull() | F.col("id").isNull()
    once = marked.where(~copied).unionByName(dedupe_readings(marked.where(copied)))
    return once.select(*readings.columns)


def lookback_filter(readings: DataFrame, as_of, lookback_seconds: float,
                    time_col: str = "recorded_at") -> DataFrame:
    """Rows with ``as_of - lookback <= time <= as_of`` (inclusive start)."""
    end = _instant(as_of)
    t = F.col(time_col)
    return readings.where((t >= end - interval(lookback_seconds)) & (t <= end))


def availability_since(readings: DataFrame, since, as_of,
                       time_col: str = "recorded_at") -> DataFrame:
    """Rows with ``since < time <= as_of`` (strict start)."""
    t = F.col(time_col)
    return readings.where((t > _instant(since)) & (t <= _instant(as_of)))


def station_attributes(stations: DataFrame) -> DataFrame:
    return stations.select("station_id", *STATION_ATTRIBUTES)


def with_station_attributes(readings: DataFrame, stations: DataFrame, how: str = "left") -> DataFrame:
    """Attach name, lat, lon and capacity by exact ``station_id`` match.

    Only the dimension columns the input lacks are joined, so a column already
    on the input wins.
    """
    wanted = [c for c in STATION_ATTRIBUTES if c not in readings.columns]
    if not wanted:
        return readings
    dim = stations.select("station_id", *wanted)
    return readings.join(dim, "station_id", how)


def training_observations(readings: DataFrame, stations: DataFrame, as_of, days_back: float = 30,
                          dedupe: Callable[[DataFrame], DataFrame] = dedupe_readings) -> DataFrame:
    """Readings of the lookback window with station attributes; readings of
    unknown stations stay, with null attributes. ``dedupe`` drops replayed copies."""
    window = dedupe(lookback_filter(readings, as_of, days_back * DAY))
    return with_station_attributes(window, stations, "left").select(*OBSERVATION_COLUMNS)


def recent_observations(readings: DataFrame, stations: DataFrame, as_of,
                        hours_back: float = 2) -> DataFrame:
    """Readings of the last ``hours_back`` hours of known stations only."""
    window = dedupe_readings(lookback_filter(readings, as_of, hours_back * HOUR))
    return with_station_attributes(window, stations, "inner").select(*OBSERVATION_COLUMNS)


def latest_by(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``, a time and then a
    whole number, nulls lowest.

    An aggregate, so each task combines its rows before the shuffle and a key
    with very many rows costs no more than any other. Numbers and times are
    picked by one number made of the order, which a task updates in place; text
    among ``columns`` makes it sort its rows first.
    """
    picked = [c for c in columns if c not in keys]
    if any(df.schema[c].dataType.typeName() in ("string", "binary", "array", "map", "struct") for c in picked):
        row = F.max_by(F.struct(*picked), F.struct(*order)).alias("_row")
        return df.groupBy(*keys).agg(row).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in picked])
    time, number = order
    steps = F.coalesce(F.unix_micros(time), F.lit(-2 ** 60)).cast("decimal(19,0)")
    # One microsecond weighs more than any two whole numbers of 64 bits differ.
    place = steps * F.lit(Decimal(2 * 10 ** 19 - 1)).cast("decimal(20,0)") + F.coalesce(number, F.lit(-2 ** 63))
    return (df.select(*keys, *picked, place.alias("_place")).groupBy(*keys)
            .agg(*[F.max_by(c, "_place").alias(c) for c in picked]))


def current_snapshot(readings: DataFrame, stations: DataFrame, as_of,
                     hours_back: float = 2) -> DataFrame:
    """Per known station, every reading at its latest time within the window
    (ties kept); stations without a reading in the window give no row."""
    window = dedupe_readings(lookback_filter(readings, as_of, hours_back * HOUR))
    known = window.join(stations.select("station_id"), "station_id", "left_semi")
    newest = known.groupBy("station_id").agg(F.max("recorded_at").alias("recorded_at"))
    at_newest = known.join(newest, ["station_id", "recorded_at"], "left_semi")
    return with_station_attributes(at_newest, stations, "inner").select(*OBSERVATION_COLUMNS)


def latest_snapshot(readings: DataFrame, stations: DataFrame, as_of) -> DataFrame:
    """Exactly one newest reading per station seen up to ``as_of``: greatest
    time, then smallest id; station attributes when the station is known."""
    upto = readings.where(F.col("recorded_at") <= _instant(as_of))
    newest = latest_by(upto, ["station_id"], [F.col("recorded_at"), -F.col("id")], READING_COLUMNS)
    return with_station_attributes(newest, stations, "left").select(*OBSERVATION_COLUMNS)


def newest_readings(readings: DataFrame) -> DataFrame:
    """Newest reading per station by (recorded_at, id), of any age."""
    return latest_by(readings, ["station_id"], [F.col("recorded_at"), F.col("id")], READING_COLUMNS)


def load_profile(readings: DataFrame, as_of, days_back: float = 30) -> DataFrame:
    """Rows, distinct ids and distinct stations per UTC day of the window."""
    window = lookback_filter(readings, as_of, days_back * DAY)
    return (window.groupBy(F.to_date("recorded_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("id").alias("n_distinct_ids"),
                 F.count_distinct("station_id").alias("n_stations")))


# Stand-in attributes for a station known only from the log.
FALLBACK_LAT = 41.9
FALLBACK_LON = -87.6
FALLBACK_CAPACITY = 20


def fallback_stations(readings: DataFrame) -> DataFrame:
    """Station metadata built from the log alone: stations ranked from 0 by
    their first appearance (smallest id), named ``Station_<rank>``."""
    first_seen = readings.groupBy("station_id").agg(F.min("id").alias("_first_id"))
    ranked = ordered_positions(first_seen, ["_first_id", "station_id"], "_rank")
    return ranked.select(
        "station_id",
        F.concat(F.lit("Station_"), F.col("_rank").cast("string")).alias("name"),
        F.lit(FALLBACK_LAT).alias("lat"),
        F.lit(FALLBACK_LON).alias("lon"),
        F.lit(FALLBACK_CAPACITY).cast("int").alias("capacity"),
    )


# Expected-result SQL (DuckDB) for the history queries at their default parameters.
_AS_OF_SQL = "TIMESTAMPTZ '2026-03-31 00:00:00+00'"
_READING_SQL_COLUMNS = ("r.id, r.station_id, r.num_bikes_available, r.num_docks_available, "
                        "r.is_installed, r.is_renting, r.is_returning, r.last_reported, r.recorded_at")

LOOKBACK_FILTER_SQL = f"""
SELECT DISTINCT * FROM station_availability
WHERE recorded_at >= {_AS_OF_SQL} - INTERVAL 30 DAY AND recorded_at <= {_AS_OF_SQL}
"""

AVAILABILITY_SINCE_SQL = f"""
SELECT DISTINCT * FROM station_availability
WHERE recorded_at > {_AS_OF_SQL} - INTERVAL 20 MINUTE AND recorded_at <= {_AS_OF_SQL}
"""

DEDUPE_READINGS_SQL = "SELECT DISTINCT * FROM station_availability"

TRAINING_OBSERVATIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM station_availability
  WHERE recorded_at >= {_AS_OF_SQL} - INTERVAL 30 DAY AND recorded_at <= {_AS_OF_SQL}
)
SELECT {_READING_SQL_COLUMNS}, s.name, s.lat, s.lon, s.capacity
FROM r LEFT JOIN stations s ON s.station_id = r.station_id
"""

RECENT_OBSERVATIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM station_availability
  WHERE recorded_at >= {_AS_OF_SQL} - INTERVAL 2 HOUR AND recorded_at <= {_AS_OF_SQL}
)
SELECT {_READING_SQL_COLUMNS}, s.name, s.lat, s.lon, s.capacity
FROM r JOIN stations s ON s.station_id = r.station_id
"""

CURRENT_SNAPSHOT_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM station_availability
  WHERE recorded_at >= {_AS_OF_SQL} - INTERVAL 2 HOUR AND recorded_at <= {_AS_OF_SQL}
    AND station_id IN (SELECT station_id FROM stations)
), m AS (SELECT station_id, max(recorded_at) AS t FROM r GROUP BY station_id)
SELECT {_READING_SQL_COLUMNS}, s.name, s.lat, s.lon, s.capacity
FROM r JOIN m ON m.station_id = r.station_id AND m.t = r.recorded_at
JOIN stations s ON s.station_id = r.station_id
"""

LATEST_SNAPSHOT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY recorded_at DESC, id ASC) AS rn
  FROM station_availability WHERE recorded_at <= {_AS_OF_SQL}
)
SELECT {_READING_SQL_COLUMNS}, s.name, s.lat, s.lon, s.capacity
FROM r LEFT JOIN stations s ON s.station_id = r.station_id WHERE r.rn = 1
"""

LOAD_PROFILE_SQL = f"""
SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT id) AS n_distinct_ids, count(DISTINCT station_id) AS n_stations
FROM station_availability
WHERE recorded_at >= {_AS_OF_SQL} - INTERVAL 30 DAY AND recorded_at <= {_AS_OF_SQL}
GROUP BY 1
"""

FALLBACK_STATIONS_SQL = """
WITH f AS (SELECT station_id, min(id) AS first_id FROM station_availability GROUP BY station_id)
SELECT station_id,
       'Station_' || CAST(row_number() OVER (ORDER BY first_id, station_id) - 1 AS VARCHAR) AS name,
       CAST(41.9 AS DOUBLE) AS lat, CAST(-87.6 AS DOUBLE) AS lon, CAST(20 AS INTEGER) AS capacity
FROM f
"""

SERIES_POSITIONS_SQL = """
WITH r AS (SELECT DISTINCT id, station_id, recorded_at FROM station_availability)
SELECT id, station_id, recorded_at,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY recorded_at, id) AS INTEGER) AS series_pos,
       CAST(row_number() OVER (ORDER BY station_id, recorded_at, id) - 1 AS BIGINT) AS global_pos
FROM r
"""


def series_positions(readings: DataFrame) -> DataFrame:
    """Position of each distinct reading within its station's series (1-based,
    by recorded_at then id) and across the whole log (0-based, by station_id,
    recorded_at, id).

    The global position comes from range-partitioned numbering, which stays
    balanced however many rows one station holds; a station's series position
    is its global position minus the station's first global position.
    """
    distinct = dedupe_readings(readings).select("id", "station_id", "recorded_at")
    numbered = ordered_positions(distinct, ["station_id", "recorded_at", "id"], "global_pos")
    firsts = numbered.groupBy("station_id").agg(F.min("global_pos").alias("_first"))
    return (numbered.join(firsts, "station_id")
            .select("id", "station_id", "recorded_at",
                    (F.col("global_pos") - F.col("_first") + 1).cast("int").alias("series_pos"),
                    F.col("global_pos").cast("long").alias("global_pos")))


def latest_features(observations: DataFrame, key: str = "station_id",
                    order: tuple[str, ...] = ("recorded_at", "id")) -> DataFrame:
    """One row per station: each column separately takes its value from the
    newest row (by ``order``) in which it is not null; null when it is null in
    every row. One aggregate, combined map-side."""
    others = [c for c in observations.columns if c != key]
    newest = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), newest)).alias(c) for c in others]
    return observations.groupBy(key).agg(*aggs).select(key, *others)


LATEST_FEATURES_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM station_availability
  WHERE recorded_at >= {_AS_OF_SQL} - INTERVAL 12 HOUR AND recorded_at <= {_AS_OF_SQL}
), o AS (
  SELECT {_READING_SQL_COLUMNS}, s.name, s.lat, s.lon, s.capacity
  FROM r JOIN stations s ON s.station_id = r.station_id
)
SELECT station_id,
  {", ".join(f"first({c} ORDER BY recorded_at DESC, id DESC) FILTER (WHERE {c} IS NOT NULL) AS {c}"
             for c in ["id", "num_bikes_available", "num_docks_available", "is_installed", "is_renting",
                       "is_returning", "last_reported", "recorded_at", "name", "lat", "lon", "capacity"])}
FROM o GROUP BY station_id
"""
