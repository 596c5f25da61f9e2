"""Queries over the forecast log: latest forecasts, run summaries, freshness
and backtests against the readings that followed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.availability import class_label
from dockwise.functions.times import interval
from dockwise.operators.history import _instant, latest_by
from dockwise.operators.labels import HORIZON_SECONDS, TOLERANCE_SECONDS, classify, first_since
from dockwise.schemas import PREDICTION_COLUMNS
from dockwise.session import materialize

FRESH_SECONDS = 15 * 60


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Each station's newest forecast: greatest created_at, then greatest id.
    Forecasts never expire."""
    return latest_by(predictions, ["station_id"], [F.col("created_at"), F.col("id")],
                     PREDICTION_COLUMNS).select(*PREDICTION_COLUMNS)


def prediction_distribution(predictions: DataFrame) -> DataFrame:
    """Forecast count per (run, label as stored)."""
    return (predictions.groupBy("created_at", "availability_prediction")
            .agg(F.count(F.lit(1)).alias("n")))


def prediction_health(predictions: DataFrame) -> DataFrame:
    """One row: stations with a forecast, and whether there is any."""
    n = F.count_distinct("station_id")
    return predictions.agg(n.alias("stations_with_forecast"), (n > 0).alias("healthy"))


def forecast_freshness(stations: DataFrame, predictions: DataFrame, as_of,
                       max_age_seconds: float = FRESH_SECONDS) -> DataFrame:
    """Per station, its newest forecast up to ``as_of`` and whether it is young
    enough to reuse (``as_of < created + max_age``)."""
    end = _instant(as_of)
    newest = (predictions.where(F.col("created_at") <= end)
              .groupBy("station_id").agg(F.max("created_at").alias("latest_created_at")))
    joined = stations.select("station_id").join(newest, "station_id", "left")
    fresh = F.coalesce(end < F.col("latest_created_at") + interval(max_age_seconds), F.lit(False))
    return joined.select("station_id", "latest_created_at", fresh.alias("fresh"))


def stations_to_rescore(freshness: DataFrame) -> DataFrame:
    """Stations whose forecast is missing or too old."""
    return freshness.where(~F.col("fresh")).select("station_id")


def judge_forecasts(predictions: DataFrame, readings: DataFrame, stations: DataFrame,
                    tolerance_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """``predictions`` with ``realized_class``, the class the station showed at the
    first reading in [prediction_time, prediction_time + tolerance], and
    ``correct``, whether it is the predicted one. Copies of a reading change neither."""
    seen = classify(readings, stations).select(
        "station_id", F.col("recorded_at").alias("_at"), "id", F.lit(False).alias("_asked"),
        F.col("availability_target_current").alias("_value"))
    asked = predictions.withColumns({"_at": F.col("prediction_time"), "_asked": F.lit(True)})
    judged = first_since(asked.unionByName(seen, allowMissingColumns=True), "realized_class", tolerance_seconds)
    return judged.select(*predictions.columns, "realized_class",
                         (F.col("predicted_availability_class") == F.col("realized_class")).alias("correct"))


def forecast_backtest(predictions: DataFrame, readings: DataFrame, stations: DataFrame,
                      tolerance_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """Each forecast with its realized class and whether they agree."""
    return judge_forecasts(predictions, readings, stations, tolerance_seconds).select(
        "id", "station_id", "predicted_availability_class", "realized_class", "correct")


def accuracy_by_station(judged: DataFrame, confidence: float = 0.8) -> DataFrame:
    """Accuracy and log loss of judged forecasts per station and UTC target day.

    The log stores no class probabilities. The predicted class is given
    ``confidence``, and the two others share the rest.
    """
    loss = F.when(F.col("correct"), -math.log(confidence)).otherwise(-math.log((1 - confidence) / 2))
    return (judged.where(F.col("realized_class").isNotNull())
            .groupBy("station_id", F.to_date("prediction_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("correct").alias("n_correct"),
                 F.avg(F.col("correct").cast("double")).alias("accuracy"), F.avg(loss).alias("log_loss")))


def class_as_of(moments: DataFrame, classed: DataFrame) -> DataFrame:
    """For each distinct (station_id, moment), the class at the station's newest
    reading up to then, of any age; moments before its first reading are left out.

    Each station's series has one row per time, however many readings share it.
    """
    seen = classed.groupBy("station_id", F.col("recorded_at").alias("moment")).agg(
        F.max_by("availability_target_current", "id").alias("_class"))
    asked = moments.select("station_id", "moment").distinct().withColumn("_asked", F.lit(True))
    both = seen.withColumn("_asked", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    so_far = (Window.partitionBy("station_id").orderBy("moment", "_asked")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (both.withColumn("_class", F.last("_class", ignorenulls=True).over(so_far))
            .where(F.col("_asked") & F.col("_class").isNotNull())
            .select("station_id", "moment", F.col("_class").alias("class_then")))


def forecast_vs_baselines(judged: DataFrame, readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per UTC target day, the accuracy of judged forecasts and of two guesses: the
    station's class when the forecast was made, and its class 24 hours before
    the target time. Forecasts that lack either guess don't count.

    The judged forecasts and the guesses are stored, since both are read twice.
    """
    rows = materialize(judged.where(F.col("realized_class").isNotNull()).select(
        "station_id", "created_at", "prediction_time", "realized_class", "correct",
        (F.col("prediction_time") - interval(24 * 3600)).alias("_day_before")))
    moments = rows.select("station_id", F.explode(F.array("created_at", "_day_before")).alias("moment"))
    then = materialize(class_as_of(moments, classify(readings, stations)))
    for moment, guess in (("created_at", "_unchanged"), ("_day_before", "_yesterday")):
        rows = rows.join(then.select("station_id", F.col("moment").alias(moment), F.col("class_then").alias(guess)),
                         ["station_id", moment])
    right = {"accuracy": F.col("correct"), "unchanged_accuracy": F.col("_unchanged") == F.col("realized_class"),
             "yesterday_accuracy": F.col("_yesterday") == F.col("realized_class")}
    return rows.groupBy(F.to_date("prediction_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c.cast("double")).alias(name) for name, c in right.items()])


def shape_forecasts(scores: DataFrame, as_of, horizon_seconds: int = HORIZON_SECONDS,
                    prob_cols: tuple[str, str, str] = ("prob_green", "prob_yellow", "prob_red")
                    ) -> DataFrame:
    """Forecast rows from per-station class scores: the class with the highest
    score (lowest class on ties), its label, the target time ``as_of + horizon``
    and the three confidences."""
    g, y, r = (F.col(c) for c in prob_cols)
    cls = F.when((g >= y) & (g >= r), F.lit(0)).when(y >= r, F.lit(1)).otherwise(F.lit(2))
    return scores.select(
        "station_id",
        cls.alias("predicted_availability_class"),
        class_label(cls).alias("availability_prediction"),
        (_instant(as_of) + interval(horizon_seconds)).alias("prediction_time"),
        F.lit(horizon_seconds // 3600).cast("int").alias("horizon_hours"),
        g.cast("double").alias("confidence_green"),
        y.cast("double").alias("confidence_yellow"),
        r.cast("double").alias("confidence_red"),
    )


LATEST_PREDICTIONS_SQL = """
SELECT id, station_id, predicted_availability_class, availability_prediction, prediction_time,
       horizon_hours, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY created_at DESC, id DESC) AS rn
      FROM predictions) WHERE rn = 1
"""

PREDICTION_DISTRIBUTION_SQL = """
SELECT created_at, availability_prediction, count(*) AS n FROM predictions GROUP BY 1, 2
"""

PREDICTION_HEALTH_SQL = """
SELECT count(DISTINCT station_id) AS stations_with_forecast, count(DISTINCT station_id) > 0 AS healthy
FROM predictions
"""

FORECAST_FRESHNESS_SQL = """
WITH n AS (
  SELECT station_id, max(created_at) AS latest_created_at FROM predictions
  WHERE created_at <= TIMESTAMPTZ '2026-03-30 12:10:00+00' GROUP BY station_id
)
SELECT s.station_id, n.latest_created_at,
       coalesce(TIMESTAMPTZ '2026-03-30 12:10:00+00' < n.latest_created_at + INTERVAL 15 MINUTE, false) AS fresh
FROM stations s LEFT JOIN n ON n.station_id = s.station_id
"""

_BACKTEST_SQL = """
WITH r0 AS (SELECT DISTINCT * FROM station_availability),
c AS (
  SELECT r.id, r.station_id, r.recorded_at,
         CAST(CASE WHEN coalesce(s.capacity, 20) = 0 THEN (CASE WHEN r.num_bikes_available > 0 THEN 0 ELSE 2 END)
              WHEN r.num_bikes_available / coalesce(s.capacity, 20) >= 0.6 THEN 0
              WHEN r.num_bikes_available / coalesce(s.capacity, 20) >= 0.3 THEN 1 ELSE 2 END AS INTEGER) AS cls
  FROM r0 r LEFT JOIN stations s ON s.station_id = r.station_id
),
m AS (
  SELECT p.id, c.cls, row_number() OVER (PARTITION BY p.id ORDER BY c.recorded_at, c.id) AS rn
  FROM predictions p JOIN c ON c.station_id = p.station_id
   AND c.recorded_at >= p.prediction_time AND c.recorded_at <= p.prediction_time + INTERVAL 15 MINUTE
)
SELECT p.id, p.station_id, p.predicted_availability_class, m.cls AS realized_class,
       p.predicted_availability_class = m.cls AS correct
FROM predictions p LEFT JOIN m ON m.id = p.id AND m.rn = 1
"""

FORECAST_BACKTEST_SQL = _BACKTEST_SQL

CONFUSION_MATRIX_SQL = f"""
WITH b AS ({_BACKTEST_SQL}),
k AS (SELECT * FROM b WHERE realized_class IS NOT NULL),
l AS (SELECT realized_class AS c FROM k UNION SELECT predicted_availability_class FROM k)
SELECT t.c AS true_class, p.c AS predicted_class,
       (SELECT count(*) FROM k WHERE k.realized_class = t.c AND k.predicted_availability_class = p.c) AS n
FROM l t, l p
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
per AS (
  SELECT l.true_class AS c,
         (SELECT n FROM cm WHERE cm.true_class = l.true_class AND cm.predicted_class = l.true_class) AS tp,
         (SELECT sum(n) FROM cm WHERE cm.predicted_class = l.true_class) AS pred_n,
         (SELECT sum(n) FROM cm WHERE cm.true_class = l.true_class) AS true_n
  FROM (SELECT DISTINCT true_class FROM cm) l
),
m AS (
  SELECT c, true_n,
         CASE WHEN pred_n = 0 THEN 0.0 ELSE tp / pred_n END AS p,
         CASE WHEN true_n = 0 THEN 0.0 ELSE tp / true_n END AS r
  FROM per
),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m)
SELECT CAST(c AS VARCHAR) AS label, p AS precision, r AS recall, f1, CAST(true_n AS BIGINT) AS support FROM f
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), CAST(sum(true_n) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', sum(p * true_n) / sum(true_n), sum(r * true_n) / sum(true_n),
       sum(f1 * true_n) / sum(true_n), CAST(sum(true_n) AS BIGINT) FROM f
"""

FORECAST_ROWS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY recorded_at DESC, id ASC) AS rn
  FROM station_availability WHERE recorded_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
), c AS (
  SELECT r.station_id,
         CAST(CASE WHEN coalesce(s.capacity, 20) = 0 THEN (CASE WHEN r.num_bikes_available > 0 THEN 0 ELSE 2 END)
              WHEN r.num_bikes_available / coalesce(s.capacity, 20) >= 0.6 THEN 0
              WHEN r.num_bikes_available / coalesce(s.capacity, 20) >= 0.3 THEN 1 ELSE 2 END AS INTEGER) AS cls
  FROM r LEFT JOIN stations s ON s.station_id = r.station_id WHERE r.rn = 1
)
SELECT station_id, cls AS predicted_availability_class,
       CASE cls WHEN 0 THEN 'green' WHEN 1 THEN 'yellow' WHEN 2 THEN 'red' END AS availability_prediction,
       TIMESTAMPTZ '2026-03-31 06:00:00+00' AS prediction_time, 6 AS horizon_hours,
       CASE WHEN cls = 0 THEN 0.8 ELSE 0.1 END AS confidence_green,
       CASE WHEN cls = 1 THEN 0.8 ELSE 0.1 END AS confidence_yellow,
       CASE WHEN cls = 2 THEN 0.8 ELSE 0.1 END AS confidence_red
FROM c
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH b AS ({_BACKTEST_SQL}), k AS (SELECT * FROM b WHERE realized_class IS NOT NULL)
SELECT count(*) AS n, count(*) FILTER (WHERE correct) AS n_correct,
       avg(CASE WHEN correct THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN correct THEN -ln(0.8) ELSE -ln(0.1) END) AS log_loss
FROM k
"""

ACCURACY_BY_STATION_SQL = f"""
WITH b AS ({_BACKTEST_SQL})
SELECT b.station_id, CAST(timezone('UTC', p.prediction_time) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE b.correct) AS n_correct, avg(CASE WHEN b.correct THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN b.correct THEN -ln(0.8) ELSE -ln(0.1) END) AS log_loss
FROM b JOIN predictions p ON p.id = b.id WHERE b.realized_class IS NOT NULL GROUP BY 1, 2
"""

FORECAST_VS_BASELINES_SQL = f"""
WITH b AS ({_BACKTEST_SQL}),
o AS (
  SELECT r.station_id, r.recorded_at, arg_max(
         CASE WHEN coalesce(s.capacity, 20) = 0 THEN (CASE WHEN r.num_bikes_available > 0 THEN 0 ELSE 2 END)
              WHEN r.num_bikes_available / coalesce(s.capacity, 20) >= 0.6 THEN 0
              WHEN r.num_bikes_available / coalesce(s.capacity, 20) >= 0.3 THEN 1 ELSE 2 END, r.id) AS cls
  FROM station_availability r LEFT JOIN stations s ON s.station_id = r.station_id GROUP BY 1, 2
),
f AS (
  SELECT p.station_id, p.created_at, p.prediction_time, p.prediction_time - INTERVAL 24 HOUR AS day_before,
         b.realized_class AS cls, b.correct
  FROM b JOIN predictions p ON p.id = b.id WHERE b.realized_class IS NOT NULL
),
g AS (
  SELECT f.*, u.cls AS unchanged, y.cls AS yesterday
  FROM f ASOF JOIN o u ON u.station_id = f.station_id AND u.recorded_at <= f.created_at
         ASOF JOIN o y ON y.station_id = f.station_id AND y.recorded_at <= f.day_before
)
SELECT CAST(timezone('UTC', prediction_time) AS DATE) AS day, count(*) AS n,
       avg(CASE WHEN correct THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN unchanged = cls THEN 1.0 ELSE 0.0 END) AS unchanged_accuracy,
       avg(CASE WHEN yesterday = cls THEN 1.0 ELSE 0.0 END) AS yesterday_accuracy
FROM g GROUP BY 1
"""
