import pytest

from dockwise import queries
from dockwise.operators import forecasts


def test_prediction_health_on_empty_log(spark, sf0001):
    empty = queries.tables.predictions(spark, sf0001).limit(0)
    row = forecasts.prediction_health(empty).collect()
    assert [tuple(r) for r in row] == [(0, False)]
