"""Splits, imputation, codes, scaling and feature selection."""

import datetime as dt
import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockwise import queries, schemas
from dockwise.operators import features, history, labels, prep, splits
from dockwise.plans import export, training
from oracle import assert_same


@pytest.mark.parametrize("query, sql", [
    (queries.holdout_split, splits.HOLDOUT_SPLIT_SQL), (queries.expanding_folds, splits.EXPANDING_FOLDS_SQL),
    (queries.impute_median, prep.IMPUTE_MEDIAN_SQL), (queries.impute_mode, prep.IMPUTE_MODE_SQL),
    (queries.category_codes, prep.CATEGORY_CODES_SQL), (queries.robust_scale, prep.ROBUST_SCALE_SQL),
    (queries.latest_features, history.LATEST_FEATURES_SQL)], ids=lambda v: getattr(v, "__name__", ""))
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_holdout_leaves_a_gap_before_the_test_rows(spark):
    # Ten made-up hourly rows: the last two are test rows, the first of them at 08:00.
    start = dt.datetime(2026, 3, 1)
    rows = [(i, "s", start + dt.timedelta(hours=i)) for i in range(10)]
    found = splits.holdout_split(spark.createDataFrame(rows, "id long, station_id string, recorded_at timestamp"))
    assert {r.id: r.split for r in found.collect()} == {
        **dict.fromkeys(range(3), "train"), **dict.fromkeys(range(3, 8), "gap"), **dict.fromkeys((8, 9), "test")}


def test_folds_expand(spark):
    rows = spark.range(9).withColumnRenamed("id", "position")
    found = splits.expanding_folds(rows, 3).collect()
    of = {(f, role): sorted(r.position for r in found if (r.fold, r.role) == (f, role))
          for f in range(3) for role in ("train", "validate")}
    assert of == {(0, "train"): [0, 1], (0, "validate"): [2, 3], (1, "train"): [0, 1, 2, 3],
                  (1, "validate"): [4, 5], (2, "train"): [0, 1, 2, 3, 4, 5], (2, "validate"): [6, 7]}


def test_selection_on_known_scores(spark):
    # Column a separates the classes, b does so less, c not at all; d has no value.
    rows = [(k, 10.0 * k + e, 1.0 * k + e, e, None) for k in range(3) for e in (-1.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "y int, a double, b double, c double, d double")
    found = prep.analyse_features(df, "y", ["a", "b", "c", "d"])
    # Between-class mean squares 300, 3 and 0, over a within-class mean square of 1.
    assert [(f, round(s, 9), r) for f, s, r in found.ranking] == [("a", 300, 1), ("b", 3, 2), ("c", 0, 3)]
    assert [f for f, _, _ in prep.select_k_best(found, 2)] == ["a", "b"]
    assert [f for _, f, _ in prep.top_features(found, 1)] == ["a"]
    nothing = prep.analyse_features(df.where("y > 5"), "y", ["a"])
    assert prep.analysis_frame(spark, nothing).count() == 0


def test_row_features_add_no_shuffle(spark, sf0001):
    obs = queries.training_observations(spark, sf0001)
    exchanges = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                 for df in (obs, features.row_features(obs))]
    assert exchanges[0] == exchanges[1]


def test_board_documents(spark, tmp_path):
    # Made-up board and forecast rows.
    board = spark.createDataFrame([("s1", None)], "station_id string, name string")
    forecast = spark.createDataFrame(
        [("s1", 2, "red", dt.datetime(2026, 3, 1, 6), 6, dt.datetime(2026, 3, 1))],
        "station_id string, predicted_availability_class int, availability_prediction string, "
        "prediction_time timestamp, horizon_hours int, created_at timestamp")
    found = {r.kind: json.loads(r.json) for r in export.export_board(board, forecast, str(tmp_path / "out")).collect()}
    assert found["station"] == {"station_id": "s1", "name": None}
    assert found["prediction"]["prediction_time"] == "2026-03-01T06:00:00.000000Z"
    with pytest.raises(ValueError):
        export.export_board(board, forecast.where(F.lit(False)), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_quantiles_are_exact(spark):
    # Made-up columns: skewed, few different values, almost one value, constant, short, empty, and none at all.
    pick = np.random.default_rng(4)
    n = 60_000
    columns = {"skewed": np.exp(pick.normal(0, 3, n)), "few": pick.integers(0, 4, n) * 1.0,
               "mostly_one": np.where(pick.random(n) < 0.001, pick.normal(0, 1, n), 1.0), "same": np.full(n, -2.5),
               "steps": np.sort(pick.integers(0, 40, n)) + np.where(np.arange(n) % 3, 0, pick.random(n)),
               "short": np.where(np.arange(n) < 5, np.arange(n), np.nan), "one": np.where(np.arange(n) == 9, 7, np.nan),
               "none": np.full(n, np.nan)}
    table = pa.table({c: pa.array(v, pa.float64(), from_pandas=True) for c, v in columns.items()})
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 0.9999, 1.0]
    found = prep.exact_quantiles(spark.createDataFrame(table), list(columns), probs)
    for c, values in columns.items():
        values = values[~np.isnan(values)]
        expected = np.quantile(values, probs).tolist() if len(values) else [None] * len(probs)
        assert found[c] == (pytest.approx(expected, rel=1e-12) if len(values) else expected), c
    assert prep.exact_quantiles(spark.createDataFrame(table).limit(0), ["few"], [0.5]) == {"few": [None]}


def test_ranks_outside_their_brackets_are_found(spark, monkeypatch):
    # Brackets around the wrong half of the column at first.
    brackets, tries = prep._brackets, []

    def misled(sample, ranks, margin):
        tries.append(margin)
        return brackets(sample, [1 - share for share in ranks] if len(tries) == 1 else ranks, margin)

    monkeypatch.setattr(prep, "_brackets", misled)
    rows = spark.range(50_000).select(F.col("id").cast("double").alias("v"))
    assert prep.exact_quantiles(rows, ["v"], [0.1, 0.8]) == {"v": [pytest.approx(4999.9), pytest.approx(39999.2)]}
    assert len(tries) > 1


def test_blocks_of_long_series_give_the_same_features_and_labels(spark):
    # Made-up readings: one station polled every 15 minutes with gaps, each third reading stored twice.
    start = dt.datetime(2026, 3, 20)
    rows = [(i, "a", (i * 7) % 13, 5, 1, 1, 1, i, start + dt.timedelta(minutes=15 * i + (i > 400) * 4000))
            for i in range(700)]
    readings = spark.createDataFrame(rows + rows[::3], schemas.AVAILABILITY)
    stations = spark.createDataFrame([("a", "A", 41.0, -87.0, 13)],
                                     "station_id string, name string, lat double, lon double, capacity int")
    as_of = "2026-03-31 00:00:00"
    series = features.series_features(history.training_observations(readings, stations, as_of))
    later = labels.future_label_asof(readings, stations).where("availability_target IS NOT NULL")
    expected = series.join(later.select("id", "availability_target"), "id")
    for block_rows in (100, 100_000):
        found = training.labelled_series(readings, stations, as_of, block_rows=block_rows).select(*expected.columns)
        assert sorted(found.collect()) == sorted(expected.collect())


def test_split_without_positions_matches_the_numbered_split(spark):
    # Made-up readings, several at the same time.
    rows = [(i, f"s{i % 3}", dt.datetime(2026, 3, 1) + dt.timedelta(minutes=20 * (i // 4))) for i in range(800)]
    labelled = spark.createDataFrame(rows, "id long, station_id string, recorded_at timestamp")
    numbered = splits.holdout_split(labelled)
    wanted = {r["id"]: r["split"] for r in numbered.collect()}
    found = splits.with_holdout(labelled).collect()
    assert {r["id"]: r["split"] for r in found} == wanted
    watched = training.with_watched(numbered.where("split = 'train'")).where("watched").select("id").collect()
    assert {r["id"] for r in found if r["watched"] and r["split"] == "train"} == {r["id"] for r in watched}


def test_top_features_with_equal_scores_come_by_name():
    ranking = [("b", 9540.880000000001, 1), ("a", 9540.88, 2), ("c", None, 3)]
    assert [f for _, f, _ in prep.top_features(prep.Analysis(ranking, ["a", "b", "c"], ["a", "b", "c"]), 5)] == ["a", "b"]
