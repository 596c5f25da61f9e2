"""Current classes, quarter-hour slots and future labels.

The training target is a station's class six hours after a reading. Readings
are stamped at ingest, a few seconds past the poll, so an exact six-hour match
needs readings snapped to quarter-hour slots first (``future_label``); on raw
readings the first reading inside a tolerance window is used instead
(``future_label_asof``).

Matching "the first reading in [lo, hi]" is an as-of join. Moments asked for and
readings are sorted together within (station, day), so both are shuffled once
and no task ever holds a whole station's series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.availability import availability_class, availability_ratio
from dockwise.functions.times import interval, ts_lit
from dockwise.operators.history import dedupe_readings, latest_by, lookback_filter, DAY
from dockwise.schemas import READING_COLUMNS

HORIZON_SECONDS = 6 * 3600
TOLERANCE_SECONDS = 15 * 60
SLOT_SECONDS = 15 * 60


def with_capacity(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach the station's capacity (null when unknown) unless present."""
    if "capacity" in readings.columns:
        return readings
    return readings.join(stations.select("station_id", "capacity"), "station_id", "left")


def classify(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``availability_ratio`` and ``availability_target_current``."""
    df = with_capacity(readings, stations)
    b, cap = F.col("num_bikes_available"), F.col("capacity")
    return (df.withColumn("availability_ratio", availability_ratio(b, cap))
            .withColumn("availability_target_current", availability_class(b, cap)))


def availability_classes(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Ratio and class of every distinct reading."""
    return (classify(dedupe_readings(readings), stations)
            .select("id", "station_id", "recorded_at", "availability_ratio",
                    "availability_target_current"))


def slot_start(ts_col: str = "recorded_at", slot_seconds: int = SLOT_SECONDS):
    width = slot_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(width)) * F.lit(width))


def slot_snapshots(readings: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """One reading per (station, quarter-hour slot): the slot's newest reading
    (greatest recorded_at, then greatest id), with ``slot_start`` as its time.

    An aggregate with map-side combining; replayed copies are identical, so
    they cannot change the pick.
    """
    slotted = readings.withColumn("slot_start", slot_start("recorded_at", slot_seconds))
    picked = latest_by(slotted, ["station_id", "slot_start"],
                       [F.col("recorded_at"), F.col("id")], READING_COLUMNS)
    return picked.select("station_id", "slot_start", *[c for c in READING_COLUMNS if c != "station_id"])


def future_label(readings: DataFrame, stations: DataFrame, horizon_seconds: int = HORIZON_SECONDS,
                 slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Each station slot with its own class and the class of the same
    station's slot exactly ``horizon`` later (null when that slot is empty)."""
    slots = classify(slot_snapshots(readings, slot_seconds), stations).select(
        "station_id", "slot_start", "availability_target_current")
    later = slots.select("station_id",
                         F.col("slot_start").alias("_target_start"),
                         F.col("availability_target_current").alias("availability_target"))
    probes = slots.withColumn("_target_start", F.col("slot_start") + interval(horizon_seconds))
    return (probes.join(later, ["station_id", "_target_start"], "left")
            .select("station_id", "slot_start", "availability_target_current", "availability_target"))


def first_since(events: DataFrame, value_col: str, reach_seconds: int, block_seconds: int = DAY) -> DataFrame:
    """Answer the ``_asked`` rows of ``events`` from the other ones, the readings.

    Events have station_id, ``_at``, id, ``_asked`` and ``_value``. Each asked row
    gets as ``value_col`` the value of its station's first reading (smallest
    ``_at``, then smallest id) in [``_at``, ``_at`` + reach], and keeps its other
    columns. Every station's events are cut into blocks of ``block_seconds``, at
    least the reach; a block also gets the first readings of the next one.
    """
    width = max(block_seconds, reach_seconds) * 1_000_000
    at, into = F.unix_micros("_at"), F.pmod(F.unix_micros("_at"), F.lit(width))
    shared = ~F.col("_asked") & (into <= reach_seconds * 1_000_000)
    blocks = F.when(shared, F.array(at - into - width, at - into)).otherwise(F.array(at - into))
    onwards = (Window.partitionBy("station_id", "_block").orderBy(F.desc("_at"), "_asked", F.desc("id"))
               .rowsBetween(Window.unboundedPreceding, 0))
    reading = F.when(~F.col("_asked") & F.col("_at").isNotNull(), F.struct("_at", "_value"))
    first = F.col("_first")
    reached = F.col("station_id").isNotNull() & (first["_at"] <= F.col("_at") + interval(reach_seconds))
    return (events.withColumn("_block", F.explode(blocks))
            .withColumn("_first", F.last(reading, ignorenulls=True).over(onwards)).where("_asked")
            .withColumn(value_col, F.when(reached, first["_value"]))
            .drop("_asked", "_value", "_block", "_first"))


def future_label_asof(readings: DataFrame, stations: DataFrame,
                      horizon_seconds: int = HORIZON_SECONDS,
                      tolerance_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """Each distinct reading with ``availability_target``: the class of the
    same station's first reading in [t + horizon, t + horizon + tolerance]."""
    ahead = interval(horizon_seconds)
    value = F.col("availability_target_current")
    events = classify(dedupe_readings(readings), stations).select("id", "station_id", F.inline(F.array(
        F.struct(F.col("recorded_at").alias("_at"), F.lit(False).alias("_asked"), value.alias("_value")),
        F.struct((F.col("recorded_at") + ahead).alias("_at"), F.lit(True).alias("_asked"),
                 F.lit(None).cast("int").alias("_value")))))
    return first_since(events, "availability_target", tolerance_seconds).select(
        "id", "station_id", (F.col("_at") - ahead).alias("recorded_at"), "availability_target")


def label_coverage(labelled: DataFrame) -> DataFrame:
    """Total, labelled and removed rows, and labelled rows per class."""
    target = F.col("availability_target")
    return labelled.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(target).alias("labelled_rows"),
        (F.count(F.lit(1)) - F.count(target)).alias("removed_rows"),
        F.count_if(target == 0).alias("n_green"),
        F.count_if(target == 1).alias("n_yellow"),
        F.count_if(target == 2).alias("n_red"),
    )


def training_label_coverage(readings: DataFrame, stations: DataFrame, as_of,
                            days_back: float = 30) -> DataFrame:
    """Coverage over the last ``days_back`` days. Only those readings, and the
    ones that can still label them, are read."""
    ahead = HORIZON_SECONDS + TOLERANCE_SECONDS
    end = ts_lit(as_of)
    window = lookback_filter(readings, end + interval(ahead), days_back * DAY + ahead)
    labels = future_label_asof(window, stations)
    return label_coverage(lookback_filter(labels, as_of, days_back * DAY))


_CLASS_SQL = """CASE WHEN coalesce(s.capacity, 20) = 0 THEN (CASE WHEN r.num_bikes_available > 0 THEN 0 ELSE 2 END)
     WHEN r.num_bikes_available / coalesce(s.capacity, 20) >= 0.6 THEN 0
     WHEN r.num_bikes_available / coalesce(s.capacity, 20) >= 0.3 THEN 1 ELSE 2 END"""

AVAILABILITY_CLASS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM station_availability)
SELECT r.id, r.station_id, r.recorded_at,
       CASE WHEN coalesce(s.capacity, 20) = 0 THEN NULL
            ELSE r.num_bikes_available / coalesce(s.capacity, 20) END AS availability_ratio,
       CAST({_CLASS_SQL} AS INTEGER) AS availability_target_current
FROM r LEFT JOIN stations s ON s.station_id = r.station_id
"""

_SLOTS_SQL = """
WITH s AS (
  SELECT *, to_timestamp(floor(epoch_us(recorded_at) / 900000000) * 900) AS slot_start,
         row_number() OVER (PARTITION BY station_id, floor(epoch_us(recorded_at) / 900000000)
                            ORDER BY recorded_at DESC, id DESC) AS rn
  FROM station_availability
)
SELECT station_id, slot_start, id, num_bikes_available, num_docks_available, is_installed,
       is_renting, is_returning, last_reported, recorded_at
FROM s WHERE rn = 1
"""

SLOT_SNAPSHOTS_SQL = _SLOTS_SQL

FUTURE_LABEL_SQL = f"""
WITH slots AS ({_SLOTS_SQL}),
c AS (
  SELECT r.station_id, r.slot_start, CAST({_CLASS_SQL} AS INTEGER) AS cls
  FROM slots r LEFT JOIN stations s ON s.station_id = r.station_id
)
SELECT a.station_id, a.slot_start, a.cls AS availability_target_current, b.cls AS availability_target
FROM c a LEFT JOIN c b ON b.station_id = a.station_id AND b.slot_start = a.slot_start + INTERVAL 6 HOUR
"""

_ASOF_SQL = f"""
WITH r0 AS (SELECT DISTINCT * FROM station_availability),
c AS (
  SELECT r.id, r.station_id, r.recorded_at, CAST({_CLASS_SQL} AS INTEGER) AS cls
  FROM r0 r LEFT JOIN stations s ON s.station_id = r.station_id
),
m AS (
  SELECT a.id, b.cls,
         row_number() OVER (PARTITION BY a.id ORDER BY b.recorded_at, b.id) AS rn
  FROM c a JOIN c b ON b.station_id = a.station_id
   AND b.recorded_at >= a.recorded_at + INTERVAL 6 HOUR
   AND b.recorded_at <= a.recorded_at + INTERVAL 6 HOUR + INTERVAL 15 MINUTE
)
SELECT c.id, c.station_id, c.recorded_at, m.cls AS availability_target
FROM c LEFT JOIN m ON m.id = c.id AND m.rn = 1
"""

FUTURE_LABEL_ASOF_SQL = _ASOF_SQL

LABEL_COVERAGE_SQL = f"""
WITH l AS ({_ASOF_SQL})
SELECT count(*) AS total_rows, count(availability_target) AS labelled_rows,
       count(*) - count(availability_target) AS removed_rows,
       count(*) FILTER (WHERE availability_target = 0) AS n_green,
       count(*) FILTER (WHERE availability_target = 1) AS n_yellow,
       count(*) FILTER (WHERE availability_target = 2) AS n_red
FROM l
WHERE recorded_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 30 DAY
  AND recorded_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
"""


def availability_class_of(df: DataFrame):
    """The class column expression for rows carrying bikes and capacity."""
    return availability_class(F.col("num_bikes_available"), F.col("capacity"))
