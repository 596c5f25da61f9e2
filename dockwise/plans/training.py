"""Training and scoring jobs for the six-hour-ahead availability classifier.

Training: 30 days of readings with station attributes -> all features on the
full series -> as-of labels -> time-ordered holdout with a one-horizon gap ->
preprocessing fitted on training rows only -> grid search over five boosting
settings on three expanding folds -> final model with early stopping on the
latest slice of the training rows -> test metrics and five-fold accuracy ->
a saved bundle (models, preprocessing state, feature order, metadata and
result tables) that becomes visible when its run row is appended.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from dockwise.functions.availability import availability_class
from dockwise.operators import metrics, model, prep
from dockwise.operators.features import HISTORY_ROWS, with_row_features, with_series_columns
from dockwise.operators.history import DAY, lookback_filter, with_station_attributes
from dockwise.operators.labels import HORIZON_SECONDS, TOLERANCE_SECONDS, future_label_asof
from dockwise.operators.positions import ordered_positions, time_blocks
from dockwise.operators.splits import TIME_ORDER, expanding_folds, holdout_split, with_holdout
from dockwise.schemas import OBSERVATION_COLUMNS, READING_COLUMNS
from dockwise.session import materialize

LABEL = "availability_target"
MODEL_VERSION = "2"
STOP_SLICE = 0.1


def split_labels(readings: DataFrame, stations: DataFrame, as_of, days_back: float = 30,
                 test_size: float = 0.2) -> DataFrame:
    """Readings of the window that have a future label, with it, ``position``
    and ``split`` (train, gap, test). No features are computed."""
    window = lookback_filter(readings, as_of, days_back * DAY)
    labelled = future_label_asof(window, stations).where(F.col(LABEL).isNotNull())
    return holdout_split(labelled, test_size)


def labelled_series(readings: DataFrame, stations: DataFrame, as_of, days_back: float = 30,
                    block_rows: int = 65536) -> DataFrame:
    """Readings of the window that have a future label, with it, their station's
    attributes and the features of their station's series.

    Labels and features come from one sorted pass over each station's readings,
    so these are shuffled once, before anything is added to them.
    """
    window = lookback_filter(readings, as_of, days_back * DAY).where(F.col("station_id").isNotNull())
    blocks = time_blocks(window.select(*READING_COLUMNS), "station_id", "recorded_at", HISTORY_ROWS + 1,
                         HORIZON_SECONDS + TOLERANCE_SECONDS, block_rows)
    block = Window.partitionBy("station_id", "_block")
    series = block.orderBy("_at", "id")
    ahead = HORIZON_SECONDS * 1_000_000
    label_time = block.orderBy("_at").rangeBetween(ahead, ahead + TOLERANCE_SECONDS * 1_000_000)
    once = (blocks.withColumn("_at", F.unix_micros("recorded_at"))
            .withColumn("_before", F.lag("id").over(series)).where(~F.col("id").eqNullSafe(F.col("_before"))))
    later = F.min(F.struct("_at", "id", "num_bikes_available")).over(label_time)
    rows = (with_series_columns(once.withColumn("_later", later), series)
            .where(~F.col("_context") & F.col("_later").isNotNull()))
    label = availability_class(F.col("_later.num_bikes_available"), F.col("capacity"))
    return (with_station_attributes(rows, stations).withColumn(LABEL, label)
            .drop("_block", "_context", "_at", "_before", "_later"))


def split_series(readings: DataFrame, stations: DataFrame, as_of, days_back: float = 30,
                 test_size: float = 0.2) -> DataFrame:
    """The stored rows of ``labelled_series`` with ``split`` (train, gap, test) and
    ``watched`` (the latest slice of the train rows, and what follows it)."""
    return with_holdout(materialize(labelled_series(readings, stations, as_of, days_back)), test_size, STOP_SLICE)


def split_rows(series: DataFrame) -> DataFrame:
    """Rows of ``split_series`` with all features and the current class. These come
    from each row alone, so only the narrower input needs to be kept."""
    rows = with_row_features(series, [*OBSERVATION_COLUMNS, LABEL, "split", "watched"])
    return rows.withColumn("availability_target_current",
                           availability_class(F.col("num_bikes_available"), F.col("capacity")))


def prepared(rows: DataFrame, state: prep.PrepState, keep: list[str]) -> DataFrame:
    out = prep.apply_prep(rows, state, keep)
    out = model.assemble(out, state.selected)
    return out.withColumn("label", F.col(LABEL).cast("double")) if LABEL in keep else out


@dataclass
class TrainingResult:
    run_path: str
    metrics: dict[str, float]


def _fold_jobs(train: DataFrame, k: int, settings_list: list[model.BoostSettings]):
    folds = expanding_folds(train, k).persist()
    jobs, evals = [], []
    for s in settings_list:
        for i in range(k):
            fold = folds.where(F.col("fold") == i)
            jobs.append((fold.where(F.col("role") == "train"), s))
            evals.append((s, i, fold.where(F.col("role") == "validate")))
    return folds, jobs, evals


def grid_search(train: DataFrame, grid: list[model.BoostSettings] = model.GRID, k: int = 3,
                parallelism: int = 16) -> list[tuple[model.BoostSettings, float, bool]]:
    """(settings, mean fold accuracy, chosen) per setting; the first best wins."""
    folds, jobs, evals = _fold_jobs(train, k, grid)
    try:
        fitted = model.fit_many(jobs, parallelism=parallelism)
        scores: dict[str, list[float]] = {}
        for (s, _, val), models in zip(evals, fitted):
            scores.setdefault(s.key(), []).append(model.accuracy(model.predict(models, val)))
    finally:
        folds.unpersist()
    means = [(s, sum(scores[s.key()]) / len(scores[s.key()])) for s in grid]
    best = max(range(len(means)), key=lambda i: (means[i][1], -i))
    return [(s, m, i == best) for i, (s, m) in enumerate(means)]


def cv_accuracy(train: DataFrame, settings: model.BoostSettings, k: int = 5,
                parallelism: int = 16) -> list[float]:
    folds, jobs, evals = _fold_jobs(train, k, [settings])
    try:
        fitted = model.fit_many(jobs, parallelism=parallelism)
        return [model.accuracy(model.predict(m, val)) for (_, _, val), m in zip(evals, fitted)]
    finally:
        folds.unpersist()


def with_watched(train: DataFrame) -> DataFrame:
    """Mark the latest slice of the training rows (``watched``), on which early
    stopping follows the loss."""
    last = train.agg(F.max("position")).first()[0] or 0
    return train.withColumn("watched", F.col("position") >= math.floor((last + 1) * (1 - STOP_SLICE)))


def early_stopped(train: DataFrame, settings: model.BoostSettings) -> model.BoostedTrees:
    """Fit on all but the latest slice of the training rows until that slice's
    log loss stops improving."""
    return model.fit(train if "watched" in train.columns else with_watched(train), settings, watch="watched")


def train_job(spark: SparkSession, readings: DataFrame, stations: DataFrame, as_of, store_root: str,
              tune: bool = True, k_features: int = 30, parallelism: int = 16) -> TrainingResult:
    split = split_rows(split_series(readings, stations, as_of))
    train_rows = split.where(F.col("split") == "train")
    test_rows = split.where(F.col("split") == "test")
    state = prep.fit_prep(train_rows, LABEL, k_features)
    train = prepared(train_rows, state, [*TIME_ORDER, "watched", LABEL])
    # Folds are cut by position.
    train = (ordered_positions(train, TIME_ORDER) if tune else train).persist()
    test = prepared(test_rows, state, ["id", LABEL]).persist()
    try:
        if tune:
            grid = grid_search(train, parallelism=parallelism)
            best = next(s for s, _, chosen in grid if chosen)
        else:  # one fit with the default settings, without tuning and fold scores
            grid, best = [], model.DEFAULT
        final = early_stopped(train, best)
        scored = model.predict(final, test)
        m = metrics.accuracy_logloss(scored, "label", "prediction", list(model.PROB_COLUMNS)).first()
        folds = cv_accuracy(train, best, 5, parallelism) if tune else []
        n_train, n_test = train.count(), test.count()
        mean = sum(folds) / len(folds) if folds else float("nan")
        std = math.sqrt(sum((a - mean) ** 2 for a in folds) / len(folds)) if folds else float("nan")
        results = {"accuracy": float(m["accuracy"]), "log_loss": float(m["log_loss"]),
                   "cv_accuracy_mean": mean, "cv_accuracy_std": std,
                   "n_train": float(n_train), "n_test": float(n_test)}
        run_path = save_run(spark, store_root, final, state, best, grid, folds, results)
    finally:
        train.unpersist()
        test.unpersist()
    return TrainingResult(run_path, results)


# Bundle layout -------------------------------------------------------------------

_RUNS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("path", T.StringType()),
                      T.StructField("trained_at", T.TimestampType())])


def save_run(spark: SparkSession, store_root: str, trees: model.BoostedTrees, state: prep.PrepState,
             best: model.BoostSettings, grid, folds: list[float],
             results: dict[str, float]) -> str:
    trained_at = dt.datetime.now(dt.timezone.utc)
    run_id = f"{trained_at.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    path = f"{store_root.rstrip('/')}/runs/{run_id}"
    model.save(spark, trees, f"{path}/model")
    state.save(spark, f"{path}/prep")
    spark.createDataFrame(
        [(s.max_depth, s.learning_rate, s.n_rounds, mean, chosen) for s, mean, chosen in grid],
        "max_depth int, learning_rate double, n_rounds int, mean_accuracy double, chosen boolean",
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/grid")
    spark.createDataFrame([(f"fold_{i}", a) for i, a in enumerate(folds)], "name string, value double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/cv")
    spark.createDataFrame(list(enumerate(trees.losses, 1)), "round int, log_loss double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/curve")
    spark.createDataFrame(list(results.items()), "metric string, value double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/metrics")
    spark.createDataFrame(model.importances(trees, state.selected), "feature string, importance double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/importance")
    meta = {"model_type": "multiclass gradient-boosted trees", "version": MODEL_VERSION, "tuned": bool(grid),
            "trained_at": trained_at.isoformat(), "n_features": len(state.selected),
            "feature_order": state.selected, "classes": list(model.CLASSES),
            "params": {"max_depth": best.max_depth, "learning_rate": best.learning_rate,
                       "n_rounds": trees.rounds, "subsample": best.subsample,
                       "colsample": best.colsample, "seed": best.seed}}
    spark.createDataFrame([(json_dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/meta")
    # The run row is appended last: the newest row always names a complete bundle.
    spark.createDataFrame([(run_id, path, trained_at)], _RUNS).coalesce(1) \
        .write.mode("append").json(f"{store_root.rstrip('/')}/_runs")
    return path


def json_dumps(obj) -> str:
    import json
    return json.dumps(obj, sort_keys=True)


def latest_run(spark: SparkSession, store_root: str) -> str | None:
    """Path of the newest complete bundle by training time."""
    try:
        runs = spark.read.schema(_RUNS).json(f"{store_root.rstrip('/')}/_runs")
    except AnalysisException:
        return None
    row = runs.orderBy(F.desc("trained_at"), F.desc("run_id")).limit(1).collect()
    return row[0]["path"] if row else None


@dataclass
class Bundle:
    path: str
    trees: model.BoostedTrees
    state: prep.PrepState

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        return cls(path, model.load(spark, f"{path}/model"), prep.PrepState.load(spark, f"{path}/prep"))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{name}")
