"""Ready-made queries over a folder of the stored tables.

Each function takes a session and the folder holding the Parquet tables
(``stations``, ``station_availability``, ``predictions``, ``feed_documents``,
``prediction_payloads``, ``later_status_documents``) and returns a lazy DataFrame, using the defaults the
service uses: history queries look back from ``HISTORY_AS_OF`` and feed queries
from ``FEED_AS_OF``.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import schemas

from dockwise.functions.times import HISTORY_AS_OF, minus, ts_lit
from dockwise.operators import ( features, forecasts, history, labels,
                                nearby, prep, spells, splits)
from dockwise.plans import export, training
from dockwise.session import materialize, stable_folder, use_utc, work_folder
from dockwise.sources import  tables


def _ready(spark: SparkSession) -> None:
    use_utc(spark)


# Noon of each day of the stored history.
PAST_NOONS = [f"2026-03-{day:02d} 12:00:00" for day in range(1, 31)]


def outage_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells in which a station had no bikes or no free docks."""
    _ready(spark)
    return spells.outage_spells(_readings(spark, folder))


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.availability(spark, folder)


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stations(spark, folder)


# History loads ------------------------------------------------------------

def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The availability log with replayed copies removed."""
    _ready(spark)
    return history.dedupe_readings(_readings(spark, folder))


def lookback_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the 30 days up to the history instant, start included."""
    _ready(spark)
    return history.dedupe_readings(
        history.lookback_filter(_readings(spark, folder), HISTORY_AS_OF, 30 * history.DAY))


def availability_since(spark: SparkSession, folder: str) -> DataFrame:
    """Readings recorded strictly after 20 minutes before the history instant."""
    _ready(spark)
    as_of = ts_lit(HISTORY_AS_OF)
    return history.dedupe_readings(
        history.availability_since(_readings(spark, folder), minus(as_of, 20 * 60), as_of))


def training_observations(spark: SparkSession, folder: str) -> DataFrame:
    """30 days of readings with station attributes, unknown stations kept."""
    _ready(spark)
    return history.training_observations(_readings(spark, folder), _stations(spark, folder),
                                         HISTORY_AS_OF)


def recent_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The last 2 hours of readings of known stations, the scoring input."""
    _ready(spark)
    return history.recent_observations(_readings(spark, folder), _stations(spark, folder),
                                       HISTORY_AS_OF)


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each known station's readings at its latest time in the last 2 hours."""
    _ready(spark)
    return history.current_snapshot(_readings(spark, folder), _stations(spark, folder),
                                    HISTORY_AS_OF)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One newest reading per station seen in the log."""
    _ready(spark)
    return history.latest_snapshot(_readings(spark, folder), _stations(spark, folder),
                                   HISTORY_AS_OF)


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and stations per day of the 30-day training load."""
    _ready(spark)
    return history.load_profile(_readings(spark, folder), HISTORY_AS_OF)


def fallback_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in station metadata derived from the log."""
    _ready(spark)
    return history.fallback_stations(_readings(spark, folder))


def series_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station and whole-log positions of every reading."""
    _ready(spark)
    return history.series_positions(_readings(spark, folder))


# Classes and labels -------------------------------------------------------

def availability_class(spark: SparkSession, folder: str) -> DataFrame:
    """Availability ratio and current class of every reading."""
    _ready(spark)
    return labels.availability_classes(_readings(spark, folder), _stations(spark, folder))


def slot_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per station and quarter-hour slot."""
    _ready(spark)
    return labels.slot_snapshots(_readings(spark, folder))


def future_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each station slot with the class exactly six hours later."""
    _ready(spark)
    return labels.future_label(_readings(spark, folder), _stations(spark, folder))


def future_label_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the class of the first reading six hours later."""
    _ready(spark)
    return labels.future_label_asof(_readings(spark, folder), _stations(spark, folder))


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled and unlabelled rows of the training window."""
    _ready(spark)
    return labels.training_label_coverage(_readings(spark, folder), _stations(spark, folder),
                                          HISTORY_AS_OF)


# Features -----------------------------------------------------------------

def all_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 51 features over the 30-day training observations."""
    _ready(spark)
    obs = history.training_observations(_readings(spark, folder), _stations(spark, folder),
                                        HISTORY_AS_OF)
    return features.all_features(obs)


def _row_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.row_features(training_observations(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar, peak-hour, cyclical and day-hour key features."""
    return _row_features(spark, folder).select("id", *features.CALENDAR_FEATURES)


def capacity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity, ratio-transform and operational-flag features."""
    cols = ["capacity_utilization", "capacity_pressure", "bikes_vs_docks_ratio", "capacity_remaining",
            "availability_ratio", "availability_ratio_squared", "availability_ratio_cubed",
            "availability_ratio_log", "availability_ratio_sqrt", "station_reliability",
            "operational_score"]
    return _row_features(spark, folder).select("id", *cols)


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Products of hour, weekday, weekend, capacity and coordinates."""
    return _row_features(spark, folder).select("id", *features.INTERACTION_FEATURES)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Bike counts one and three hours of readings earlier, and changes."""
    return all_features(spark, folder).select("id", "station_id", *features.LAG_FEATURES)


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling mean, deviation and extremes over 8, 24 and 48 readings."""
    return all_features(spark, folder).select("id", *features.ROLLING_FEATURES)


def trend_features(spark: SparkSession, folder: str) -> DataFrame:
    """Deviation from and ratio to the two-hour mean, and its change."""
    return all_features(spark, folder).select("id", *features.TREND_FEATURES)


# Forecast log ---------------------------------------------------------------

# Instant the freshness check runs at: mid-day, while forecast runs are recent.
FRESHNESS_AS_OF = "2026-03-30 12:10:00"


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's most recent forecast."""
    _ready(spark)
    return forecasts.latest_predictions(tables.predictions(spark, folder))


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts per label in each run."""
    _ready(spark)
    return forecasts.prediction_distribution(tables.predictions(spark, folder))


def prediction_health(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with a forecast and a healthy flag."""
    _ready(spark)
    return forecasts.prediction_health(tables.predictions(spark, folder))


def forecast_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose forecast can be reused, and those to score again."""
    _ready(spark)
    return forecasts.forecast_freshness(_stations(spark, folder), tables.predictions(spark, folder),
                                        FRESHNESS_AS_OF)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored forecast against the class seen at its target time."""
    _ready(spark)
    return forecasts.forecast_backtest(tables.predictions(spark, folder), _readings(spark, folder),
                                       _stations(spark, folder))


def _judged_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return forecasts.judge_forecasts(tables.predictions(spark, folder), _readings(spark, folder),
                                     _stations(spark, folder))


def forecast_accuracy_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and log loss of stored forecasts per station and day."""
    return forecasts.accuracy_by_station(_judged_forecasts(spark, folder))


def forecast_vs_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, stored forecasts against two guesses that need no model."""
    return forecasts.forecast_vs_baselines(_judged_forecasts(spark, folder), _readings(spark, folder),
                                           _stations(spark, folder))


def _judged(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_backtest(spark, folder).where("realized_class IS NOT NULL")


# Data quality --------------------------------------------------------------


# Landed feeds -------------------------------------------------------------


# Model-server payloads ------------------------------------------------------


# Preprocessing, training and scoring ----------------------------------------

# Rows per fold set used when listing expanding folds.
FOLDS = 3


def _labelled_split(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return training.split_rows(
        training.split_series(_readings(spark, folder), _stations(spark, folder), HISTORY_AS_OF))


def _label_split(spark: SparkSession, folder: str) -> DataFrame:
    _ready(spark)
    return training.split_labels(_readings(spark, folder), _stations(spark, folder), HISTORY_AS_OF)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows split 80/20 by time with a one-horizon gap."""
    return _label_split(spark, folder).select("id", "position", "split")


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Three expanding time folds over the training rows."""
    train_rows = _label_split(spark, folder).where(F.col("split") == "train")
    return splits.expanding_folds(train_rows, FOLDS).select("fold", "id", "role")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Training observations with numeric nulls filled by column medians."""
    obs = materialize(training_observations(spark, folder))
    medians = prep.fit_medians(obs, prep.MEDIAN_COLUMNS)
    return prep.apply_medians(obs, medians).select("id", *prep.MEDIAN_COLUMNS)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Training observations with missing names filled by the most frequent one."""
    obs = training_observations(spark, folder)
    return prep.apply_mode(obs, "name", prep.fit_mode(obs, "name")).select("id", "name")


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Names and day-hour keys replaced by their rank among sorted values."""
    feats = _row_features(spark, folder)
    named = prep.apply_mode(feats, "name", prep.fit_mode(feats, "name"))
    coded = prep.apply_codes(named, "name", prep.fit_codes(named, "name"), "name_code")
    coded = prep.apply_codes(coded, "dow_hour_interaction",
                             prep.fit_codes(coded, "dow_hour_interaction"), "dow_hour_code")
    return coded.select("id", "name_code", "dow_hour_code")


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed observations centred on medians and divided by IQRs."""
    obs = materialize(training_observations(spark, folder))
    cols = ["num_bikes_available", "num_docks_available", "capacity", "is_renting"]
    medians, scaler = prep.fit_numeric(obs, cols)
    scaled = prep.apply_scaler(prep.apply_medians(obs, medians), scaler, "_scaled")
    return scaled.select("id", *[f"{c}_scaled" for c in cols])


def _train_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = _labelled_split(spark, folder).where(F.col("split") == "train")
    codes = prep.fit_codes(rows, "dow_hour_interaction")
    coded = prep.apply_codes(rows, "dow_hour_interaction", codes, "_dow_code")
    return coded.withColumn("dow_hour_interaction", F.col("_dow_code").cast("double")).drop("_dow_code")


def _analysis(spark: SparkSession, folder: str) -> prep.Analysis:
    return prep.analyse_features(_train_rows(spark, folder), training.LABEL)


def feature_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """ANOVA F score and rank of every candidate feature on the training rows."""
    return prep.analysis_frame(spark, _analysis(spark, folder))


def select_k_best(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 best candidates by F, in candidate order."""
    rows = prep.select_k_best(_analysis(spark, folder), 30)
    return spark.createDataFrame(rows, "feature string, position int, f_score double")


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The five candidates with the highest F."""
    rows = prep.top_features(_analysis(spark, folder), 5)
    return spark.createDataFrame(rows, "rank int, feature string, f_score double")


def _model_store(spark: SparkSession, folder: str) -> str:
    key = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16]
    return stable_folder(spark, f"models-{training.MODEL_VERSION}/{key}")


def trained_bundle(spark: SparkSession, folder: str) -> training.Bundle:
    """The newest complete model saved for these tables. When there is none, one
    is fitted with the default settings, without tuning."""
    _ready(spark)
    store = _model_store(spark, folder)
    path = training.latest_run(spark, store)
    if path is None:
        path = training.train_job(spark, _readings(spark, folder), _stations(spark, folder),
                                  HISTORY_AS_OF, store, tune=False).run_path
    return training.Bundle.load(spark, path)


def training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune, train, evaluate and save the classifier on the tables as they are
    now; returns its metrics (accuracy, log loss, fold accuracy, row counts)."""
    _ready(spark)
    run = training.train_job(spark, _readings(spark, folder), _stations(spark, folder), HISTORY_AS_OF,
                             _model_store(spark, folder))
    return spark.createDataFrame(list(run.metrics.items()), "metric string, value double")


def model_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized importance per selected feature, with the top ten flagged."""
    imp = trained_bundle(spark, folder).table(spark, "importance")
    top = imp.orderBy(F.desc("importance"), F.asc("feature")).limit(10).select(
        "feature", F.lit(True).alias("top10"))
    return (imp.join(top, "feature", "left")
            .select("feature", "importance", F.coalesce("top10", F.lit(False)).alias("top10")))


# Start-up, and every two hours after it.
CYCLE_TIMES = [f"2026-03-31 {hour:02d}:00:00" for hour in (0, 2, 4, 6)]


def _default_split(spark: SparkSession, folder: str):
    split = _labelled_split(spark, folder)
    train_rows = split.where(F.col("split") == "train")
    test_rows = split.where(F.col("split") == "test")
    state = prep.fit_prep(train_rows, training.LABEL)
    keep = ["id", "station_id", "watched", training.LABEL]
    return (training.prepared(train_rows, state, keep), training.prepared(test_rows, state, keep), state)


def preprocess_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared training frame: labels and the selected features after
    imputation, codes and scaling fitted on the training rows."""
    train, _, state = _default_split(spark, folder)
    return train.select("id", "station_id", training.LABEL, *state.selected)


def latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the last non-null value of every column over the last 12 hours."""
    _ready(spark)
    obs = history.recent_observations(_readings(spark, folder), _stations(spark, folder),
                                      HISTORY_AS_OF, 12)
    return history.latest_features(obs)
