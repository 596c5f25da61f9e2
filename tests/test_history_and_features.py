import pytest

from pyspark.sql import functions as F

from dockwise import queries
from dockwise.operators import features, history, labels

from oracle import assert_same

CASES = [
    (queries.dedupe_readings, history.DEDUPE_READINGS_SQL),
    (queries.lookback_filter, history.LOOKBACK_FILTER_SQL),
    (queries.availability_since, history.AVAILABILITY_SINCE_SQL),
    (queries.training_observations, history.TRAINING_OBSERVATIONS_SQL),
    (queries.recent_observations, history.RECENT_OBSERVATIONS_SQL),
    (queries.current_snapshot, history.CURRENT_SNAPSHOT_SQL),
    (queries.latest_snapshot, history.LATEST_SNAPSHOT_SQL),
    (queries.load_profile, history.LOAD_PROFILE_SQL),
    (queries.fallback_stations, history.FALLBACK_STATIONS_SQL),
    (queries.series_positions, history.SERIES_POSITIONS_SQL),
    (queries.availability_class, labels.AVAILABILITY_CLASS_SQL),
    (queries.slot_snapshots, labels.SLOT_SNAPSHOTS_SQL),
    (queries.future_label, labels.FUTURE_LABEL_SQL),
    (queries.future_label_asof, labels.FUTURE_LABEL_ASOF_SQL),
    (queries.label_coverage, labels.LABEL_COVERAGE_SQL),
    (queries.all_features, features.ALL_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


def test_features_with_small_blocks_and_chunks(spark, odd_dir):
    """Force the hot-station path: series cut into 50-row blocks with context
    rows and numbered in 15-minute chunks must give the same features."""
    from dockwise.functions.times import HISTORY_AS_OF
    from dockwise.sources import tables

    obs = history.training_observations(tables.availability(spark, odd_dir),
                                        tables.stations(spark, odd_dir), HISTORY_AS_OF)
    small = features.all_features(obs, block_rows=50, chunk_seconds=900)
    assert_same(small, odd_dir, features.ALL_FEATURES_SQL)


def test_newest_row_by_time_then_number(spark):
    # Made-up rows: equal times, far apart and missing numbers, and times before 1970.
    rows = [("a", 10, 2 ** 63 - 1, 1), ("a", 11, -2 ** 63 + 1, 2), ("b", 5, 7, 3), ("b", 5, 8, 4), ("b", 5, None, 5),
            ("c", -9, 1, 6), ("c", None, 99, 7), ("d", None, None, 8)]
    table = spark.createDataFrame(rows, "k string, t long, n long, v int").withColumn("t", F.timestamp_micros("t"))
    newest = history.latest_by(table, ["k"], [F.col("t"), F.col("n")], ["k", "v"])
    assert {r.k: r.v for r in newest.collect()} == {"a": 2, "b": 4, "c": 6, "d": 8}
    assert "SortAggregate" not in newest._jdf.queryExecution().executedPlan().toString()


def test_first_reading_in_reach(spark):
    # Made-up readings around a day's end: (station, second, id, value).
    day = 86400
    seen = [("s", day - 5, 1, 10), ("s", day, 4, 41), ("s", day, 3, 31), ("s", day + 9, 5, None), ("t", day, 6, 60)]
    asked = [("s", day - 5, 10), ("s", day - 4, 31), ("s", day + 1, None), ("s", day - 16, None), ("s", day - 15, 10),
             ("t", day - 10, 60), ("t", day - 11, None), (None, day, None), ("s", None, None)]
    events = [(s, at, i, False, v) for s, at, i, v in seen] + [(s, at, n, True, None) for n, (s, at, _) in enumerate(asked)]
    table = spark.createDataFrame(events, "station_id string, _at long, id long, _asked boolean, _value int")
    found = labels.first_since(table.withColumn("_at", F.timestamp_seconds("_at")), "value", 10)
    assert {r.id: r.value for r in found.collect()} == {n: value for n, (_, _, value) in enumerate(asked)}


def test_labels_shuffle_readings_twice_at_most(spark, sf0001):
    plan = queries.future_label_asof(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2


@pytest.mark.parametrize("most", [0, 10])
def test_few_copies_are_dropped_without_shuffling_other_rows(spark, most):
    # Made-up readings: ids 1 and 3 and the missing id repeat.
    rows = [(1, "a"), (2, "b"), (1, "a"), (3, "c"), (3, "c"), (3, "c"), (4, None), (None, "d"), (None, "d")]
    log = spark.createDataFrame(rows, "id long, station_id string").repartition(3)
    once = history.dedupe_few_copies(log, most)
    if most:  # the one exchange belongs to the copied rows
        assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert once.columns == log.columns
    assert sorted(once.collect(), key=str) == sorted(history.dedupe_readings(log).collect(), key=str)
