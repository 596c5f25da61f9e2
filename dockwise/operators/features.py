"""The 51 time-series and calendar features of each reading.

Series features (lags, rolling statistics, trends) count rows, not time: four
readings stand for an hour, so a missed poll is not filled. A station's series
is its readings ordered by (recorded_at, id).

All row-frame windows run over (station, block) partitions: each station's
series is numbered, cut into blocks of ``block_rows`` positions, and every
block also receives the last rows of the block before it as context. A station
with a large share of all readings is therefore spread over many tasks, and
all windows share one exchange and one sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockwise.functions.availability import availability_ratio
from dockwise.operators.positions import key_positions, with_history_blocks

# The 51 features in their fixed order.
CALENDAR_FEATURES = ["hour_of_day", "day_of_week", "is_weekend", "month", "day_of_month",
                     "is_morning_peak", "is_evening_peak", "is_peak_hours",
                     "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
                     "dow_hour_interaction"]
LAG_FEATURES = ["num_bikes_1h_ago", "num_bikes_3h_ago", "bikes_change_1h", "bikes_change_3h",
                "bikes_pct_change_1h"]
ROLLING_FEATURES = ["avg_bikes_2h", "avg_bikes_6h", "avg_bikes_12h",
                    "std_bikes_2h", "std_bikes_6h", "std_bikes_12h",
                    "min_bikes_2h", "min_bikes_6h", "min_bikes_12h",
                    "max_bikes_2h", "max_bikes_6h", "max_bikes_12h", "volatility_2h"]
TREND_FEATURES = ["trend_last_2h", "bikes_vs_avg_ratio", "trend_acceleration"]
CAPACITY_FEATURES = ["capacity_utilization", "capacity_pressure", "bikes_vs_docks_ratio",
                     "capacity_remaining", "availability_ratio_squared", "availability_ratio_cubed",
                     "availability_ratio_log", "availability_ratio_sqrt", "station_reliability",
                     "operational_score"]
INTERACTION_FEATURES = ["hour_dow_interaction", "hour_weekend_interaction",
                        "capacity_hour_interaction", "weekend_capacity_interaction",
                        "lat_lon_interaction"]
FEATURES = (CALENDAR_FEATURES + LAG_FEATURES + ROLLING_FEATURES + TREND_FEATURES
            + CAPACITY_FEATURES + INTERACTION_FEATURES)

# Lags in rows (one and three hours of 15-minute polls) and rolling frame sizes.
LAG_1H = 4
LAG_3H = 12
FRAMES = {"2h": 8, "6h": 24, "12h": 48}
MORNING_PEAK = [7, 8, 9]
EVENING_PEAK = [17, 18, 19]
# Rows of earlier history any series feature needs: the longest frame, plus
# one for the previous row's trend.
HISTORY_ROWS = max(FRAMES.values())


def _local(ts: Column, tz: str) -> Column:
    return ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)


def calendar_columns(ts: Column, tz: str = "UTC") -> dict[str, Column]:
    local = _local(ts, tz)
    hour = F.hour(local)
    dow = F.weekday(local) + 1  # Monday 1 .. Sunday 7
    month = F.month(local)
    two_pi = 2 * math.pi
    morning = hour.isin(MORNING_PEAK)
    evening = hour.isin(EVENING_PEAK)
    return {
        "hour_of_day": hour,
        "day_of_week": dow,
        "is_weekend": dow.isin(6, 7).cast("int"),
        "month": month,
        "day_of_month": F.dayofmonth(local),
        "is_morning_peak": morning.cast("int"),
        "is_evening_peak": evening.cast("int"),
        "is_peak_hours": (morning | evening).cast("int"),
        "hour_sin": F.sin(F.lit(two_pi) * hour / 24),
        "hour_cos": F.cos(F.lit(two_pi) * hour / 24),
        "dow_sin": F.sin(F.lit(two_pi) * dow / 7),
        "dow_cos": F.cos(F.lit(two_pi) * dow / 7),
        "month_sin": F.sin(F.lit(two_pi) * month / 12),
        "month_cos": F.cos(F.lit(two_pi) * month / 12),
        "dow_hour_interaction": F.concat_ws("_", dow.cast("string"), hour.cast("string")),
    }


def capacity_columns(df: DataFrame) -> dict[str, Column]:
    b, d, cap = F.col("num_bikes_available"), F.col("num_docks_available"), F.col("capacity")
    r = F.col("availability_ratio")
    capd = cap.cast("double")
    return {
        "capacity_utilization": F.try_divide(b.cast("double"), capd),
        "capacity_pressure": F.try_divide((cap - b).cast("double"), capd),
        "bikes_vs_docks_ratio": F.try_divide(b.cast("double"), (d + 1).cast("double")),
        "capacity_remaining": (cap - b).cast("int"),
        "availability_ratio_squared": r * r,
        "availability_ratio_cubed": r * r * r,
        "availability_ratio_log": F.when(r > -1, F.log1p(r)),
        "availability_ratio_sqrt": F.when(r >= 0, F.sqrt(r)),
        "station_reliability": F.col("is_installed").bitwiseAND(F.col("is_renting"))
                                .bitwiseAND(F.col("is_returning")),
        "operational_score": F.col("is_installed") + F.col("is_renting") + F.col("is_returning"),
    }


def interaction_columns(df: DataFrame) -> dict[str, Column]:
    hour, dow, wk = F.col("hour_of_day"), F.col("day_of_week"), F.col("is_weekend")
    cap = F.col("capacity")
    out = {
        "hour_dow_interaction": hour * dow,
        "hour_weekend_interaction": hour * wk,
        "capacity_hour_interaction": cap * hour,
        "weekend_capacity_interaction": wk * cap,
    }
    if "lat" in df.columns and "lon" in df.columns:
        out["lat_lon_interaction"] = F.col("lat") * F.col("lon")
    else:
        out["lat_lon_interaction"] = F.lit(None).cast("double")
    return out


def series_features(df: DataFrame, block_rows: int = 65536, chunk_seconds: int = 3600,
                    more: Callable[[WindowSpec], dict[str, Column]] | None = None) -> DataFrame:
    """Add lag, rolling and trend features computed over each station's series.

    ``more`` gives further columns over the same window, which reaches back at
    most ``HISTORY_ROWS`` rows.
    """
    positioned = key_positions(df, "station_id", "recorded_at", ["id"], "_pos", chunk_seconds)
    blocks = with_history_blocks(positioned, "station_id", "_pos", HISTORY_ROWS + 1, block_rows)
    w = Window.partitionBy("station_id", "_block").orderBy("_pos")
    return with_series_columns(blocks, w, more(w) if more else {}).where(~F.col("_context")).drop("_pos", "_block", "_context")


def with_series_columns(blocks: DataFrame, w: WindowSpec, more: dict[str, Column] | None = None) -> DataFrame:
    """Add the series features, and ``more`` columns, over the window ``w`` of each block."""
    b = F.col("num_bikes_available")
    cols = dict(more or {})
    lag1 = F.coalesce(F.lag(b, LAG_1H).over(w), b)
    lag3 = F.coalesce(F.lag(b, LAG_3H).over(w), b)
    cols["num_bikes_1h_ago"] = lag1
    cols["num_bikes_3h_ago"] = lag3
    for suffix, n in FRAMES.items():
        frame = w.rowsBetween(1 - n, 0)
        cols[f"avg_bikes_{suffix}"] = F.avg(b).over(frame)
        cols[f"std_bikes_{suffix}"] = F.coalesce(F.stddev_samp(b).over(frame), F.lit(0.0))
        cols[f"min_bikes_{suffix}"] = F.min(b).over(frame)
        cols[f"max_bikes_{suffix}"] = F.max(b).over(frame)
    step1 = blocks.withColumns(cols)
    step1 = step1.withColumns({
        "bikes_change_1h": (b - F.col("num_bikes_1h_ago")).cast("int"),
        "bikes_change_3h": (b - F.col("num_bikes_3h_ago")).cast("int"),
        "volatility_2h": F.col("std_bikes_2h"),
        "trend_last_2h": b - F.col("avg_bikes_2h"),
        "bikes_vs_avg_ratio": F.try_divide(b.cast("double"), F.col("avg_bikes_2h") + 1),
    })
    step1 = step1.withColumn(
        "bikes_pct_change_1h",
        F.try_divide(F.col("bikes_change_1h").cast("double"), (F.col("num_bikes_1h_ago") + 1).cast("double")))
    return step1.withColumn("trend_acceleration", F.col("trend_last_2h") - F.lag("trend_last_2h", 1).over(w))


def series_ends(readings: DataFrame, start: Column) -> DataFrame:
    """The readings from ``start`` on, with at least as many earlier ones of each
    station as their series features reach back to.

    Whole days are kept. A day's readings count by the 64 parts of the day in which
    there are any, so that repeated copies of a reading never count twice.
    """
    day, part = 86_400, 86_400 // 64
    second = F.unix_seconds("recorded_at")
    at = F.floor(F.pmod(second, F.lit(day)) / part).cast("int")
    parts = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    days = (readings.where(F.col("recorded_at") < start)
            .groupBy("station_id", F.floor(second / day).alias("_day")).agg(F.bit_count(parts).alias("_seen")))
    later = Window.partitionBy("station_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, 0)
    enough = (days.withColumn("_seen", F.sum("_seen").over(later)).where(F.col("_seen") > HISTORY_ROWS)
              .groupBy("station_id").agg(F.max("_day").alias("_first")))
    return (readings.join(enough, "station_id", "left")
            .where((F.col("recorded_at") >= start) | F.col("_first").isNull() | (second >= F.col("_first") * day))
            .select(*readings.columns))


def row_features(observations: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``availability_ratio`` (unless present) and the features that depend
    on their own row only: calendar, capacity and interaction. No shuffle."""
    df = observations
    if "availability_ratio" not in df.columns:
        df = df.withColumn("availability_ratio",
                           availability_ratio(F.col("num_bikes_available"), F.col("capacity")))
    df = df.withColumns(calendar_columns(F.col("recorded_at"), tz))
    df = df.withColumns(capacity_columns(df))
    return df.withColumns(interaction_columns(df))


def all_features(observations: DataFrame, tz: str = "UTC", block_rows: int = 65536,
                 chunk_seconds: int = 3600) -> DataFrame:
    """Add ``availability_ratio`` (unless present) and the 51 features.

    The input holds one row per reading with the observation columns
    (reading fields plus name, lat, lon, capacity). Rows are unchanged.
    """
    return with_row_features(series_features(observations, block_rows, chunk_seconds), observations.columns, tz)


def with_row_features(series: DataFrame, columns: list[str], tz: str = "UTC") -> DataFrame:
    """Complete the rows of ``series_features``: ``columns``, then all features.

    What depends on a row alone comes after the series features, so that it is
    never shuffled or stored with them.
    """
    df = row_features(series, tz)
    base = [c for c in columns if c not in FEATURES]
    if "availability_ratio" not in base:
        base.append("availability_ratio")
    return df.select(*base, *FEATURES)


# Expected-result SQL (DuckDB): all features over the training observations at the
# default as_of, one row per distinct id.
ALL_FEATURES_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM station_availability
  WHERE recorded_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 30 DAY
    AND recorded_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
), o AS (
  SELECT r.*, s.name, s.lat, s.lon, s.capacity,
         CASE WHEN coalesce(s.capacity, 20) = 0 THEN NULL
              ELSE r.num_bikes_available / coalesce(s.capacity, 20) END AS availability_ratio,
         timezone('UTC', r.recorded_at) AS lt
  FROM r LEFT JOIN stations s ON s.station_id = r.station_id
), cal AS (
  SELECT *, CAST(hour(lt) AS INTEGER) AS hour_of_day, CAST(isodow(lt) AS INTEGER) AS day_of_week,
         CAST(month(lt) AS INTEGER) AS month, CAST(day(lt) AS INTEGER) AS day_of_month
  FROM o
), w AS (
  SELECT *,
    coalesce(lag(num_bikes_available, 4) OVER s, num_bikes_available) AS num_bikes_1h_ago,
    coalesce(lag(num_bikes_available, 12) OVER s, num_bikes_available) AS num_bikes_3h_ago,
    avg(num_bikes_available) OVER f8 AS avg_bikes_2h,
    avg(num_bikes_available) OVER f24 AS avg_bikes_6h,
    avg(num_bikes_available) OVER f48 AS avg_bikes_12h,
    coalesce(stddev_samp(num_bikes_available) OVER f8, 0.0) AS std_bikes_2h,
    coalesce(stddev_samp(num_bikes_available) OVER f24, 0.0) AS std_bikes_6h,
    coalesce(stddev_samp(num_bikes_available) OVER f48, 0.0) AS std_bikes_12h,
    min(num_bikes_available) OVER f8 AS min_bikes_2h,
    min(num_bikes_available) OVER f24 AS min_bikes_6h,
    min(num_bikes_available) OVER f48 AS min_bikes_12h,
    max(num_bikes_available) OVER f8 AS max_bikes_2h,
    max(num_bikes_available) OVER f24 AS max_bikes_6h,
    max(num_bikes_available) OVER f48 AS max_bikes_12h
  FROM cal
  WINDOW s AS (PARTITION BY station_id ORDER BY recorded_at, id),
         f8 AS (PARTITION BY station_id ORDER BY recorded_at, id ROWS BETWEEN 7 PRECEDING AND CURRENT ROW),
         f24 AS (PARTITION BY station_id ORDER BY recorded_at, id ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
         f48 AS (PARTITION BY station_id ORDER BY recorded_at, id ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)
), t AS (
  SELECT *, num_bikes_available - avg_bikes_2h AS trend_last_2h FROM w
)
SELECT id, station_id, num_bikes_available, num_docks_available, is_installed, is_renting,
  is_returning, last_reported, recorded_at, name, lat, lon, capacity, availability_ratio,
  hour_of_day, day_of_week, CAST(day_of_week IN (6, 7) AS INTEGER) AS is_weekend, month, day_of_month,
  CAST(hour_of_day IN (7, 8, 9) AS INTEGER) AS is_morning_peak,
  CAST(hour_of_day IN (17, 18, 19) AS INTEGER) AS is_evening_peak,
  CAST(hour_of_day IN (7, 8, 9, 17, 18, 19) AS INTEGER) AS is_peak_hours,
  sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
  sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
  CAST(day_of_week AS VARCHAR) || '_' || CAST(hour_of_day AS VARCHAR) AS dow_hour_interaction,
  num_bikes_1h_ago, num_bikes_3h_ago,
  CAST(num_bikes_available - num_bikes_1h_ago AS INTEGER) AS bikes_change_1h,
  CAST(num_bikes_available - num_bikes_3h_ago AS INTEGER) AS bikes_change_3h,
  CASE WHEN num_bikes_1h_ago + 1 = 0 THEN NULL
       ELSE (num_bikes_available - num_bikes_1h_ago) / (num_bikes_1h_ago + 1) END AS bikes_pct_change_1h,
  avg_bikes_2h, avg_bikes_6h, avg_bikes_12h, std_bikes_2h, std_bikes_6h, std_bikes_12h,
  min_bikes_2h, min_bikes_6h, min_bikes_12h, max_bikes_2h, max_bikes_6h, max_bikes_12h,
  std_bikes_2h AS volatility_2h,
  trend_last_2h,
  CASE WHEN avg_bikes_2h + 1 = 0 THEN NULL ELSE num_bikes_available / (avg_bikes_2h + 1) END AS bikes_vs_avg_ratio,
  trend_last_2h - lag(trend_last_2h) OVER (PARTITION BY station_id ORDER BY recorded_at, id) AS trend_acceleration,
  CASE WHEN capacity = 0 THEN NULL ELSE num_bikes_available / capacity END AS capacity_utilization,
  CASE WHEN capacity = 0 THEN NULL ELSE (capacity - num_bikes_available) / capacity END AS capacity_pressure,
  CASE WHEN num_docks_available + 1 = 0 THEN NULL
       ELSE num_bikes_available / (num_docks_available + 1) END AS bikes_vs_docks_ratio,
  CAST(capacity - num_bikes_available AS INTEGER) AS capacity_remaining,
  availability_ratio * availability_ratio AS availability_ratio_squared,
  availability_ratio * availability_ratio * availability_ratio AS availability_ratio_cubed,
  CASE WHEN availability_ratio > -1 THEN ln(1 + availability_ratio) END AS availability_ratio_log,
  CASE WHEN availability_ratio >= 0 THEN sqrt(availability_ratio) END AS availability_ratio_sqrt,
  CAST(is_installed & is_renting & is_returning AS INTEGER) AS station_reliability,
  CAST(is_installed + is_renting + is_returning AS INTEGER) AS operational_score,
  CAST(hour_of_day * day_of_week AS INTEGER) AS hour_dow_interaction,
  CAST(hour_of_day * CAST(day_of_week IN (6, 7) AS INTEGER) AS INTEGER) AS hour_weekend_interaction,
  CAST(capacity * hour_of_day AS INTEGER) AS capacity_hour_interaction,
  CAST(CAST(day_of_week IN (6, 7) AS INTEGER) * capacity AS INTEGER) AS weekend_capacity_interaction,
  lat * lon AS lat_lon_interaction
FROM t
"""


def feature_sql(columns: list[str]) -> str:
    """Expected-result SQL selecting ``columns`` of the all-features query."""
    return f"WITH a AS ({ALL_FEATURES_SQL}) SELECT {', '.join(columns)} FROM a"
