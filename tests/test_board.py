import pytest

from dockwise import queries
from dockwise.operators import nearby


def test_nearest_across_the_date_line_and_at_one_place(spark):
    # Made-up stations: two at one place, one across the date line, one empty, one far away.
    rows = [("a", 10.0, 179.999, 5), ("b", 10.0, 179.999, 1), ("c", 10.0, -179.999, 2),
            ("empty", 10.0, 179.998, 0), ("far", -60.0, 20.0, 3), ("nowhere", 0.0, 0.0, 9)]
    made = spark.createDataFrame(rows, "station_id string, lat double, lon double, num_bikes_available int")
    got = {}
    for r in nearby.nearest_stocked_stations(made, k=2).orderBy("station_id", "rank").collect():
        got.setdefault(r["station_id"], []).append(r["near_station_id"])
    assert got == {"a": ["b", "c"], "b": ["a", "c"], "c": ["a", "b"], "empty": ["a", "b"], "far": ["a", "b"]}
