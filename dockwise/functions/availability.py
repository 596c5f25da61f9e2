"""Availability ratio and the three-class availability label.

Class 0 is green (plenty of bikes), 1 yellow, 2 red. The ratio is bikes over
capacity; a station without a known capacity counts as 20 docks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default capacity for a station whose capacity is unknown.
DEFAULT_CAPACITY = 20
# Ratio thresholds: at or above GREEN_AT is green, at or above YELLOW_AT yellow.
GREEN_AT = 0.6
YELLOW_AT = 0.3
# Class number to display label.
CLASS_LABELS = {0: "green", 1: "yellow", 2: "red"}


def effective_capacity(capacity: Column) -> Column:
    return F.coalesce(capacity, F.lit(DEFAULT_CAPACITY))


def availability_ratio(bikes: Column, capacity: Column) -> Column:
    """bikes / capacity (20 when unknown), unclamped; null when capacity is 0."""
    return F.try_divide(bikes.cast("double"), effective_capacity(capacity).cast("double"))


def availability_class(bikes: Column, capacity: Column) -> Column:
    """0 green when ratio >= 0.6, 1 yellow when >= 0.3, else 2 red.

    Zero capacity has no ratio: it is green when bikes are docked anyway and
    red otherwise.
    """
    cap = effective_capacity(capacity)
    ratio = availability_ratio(bikes, capacity)
    return (F.when(cap == 0, F.when(bikes > 0, F.lit(0)).otherwise(F.lit(2)))
            .when(ratio >= GREEN_AT, F.lit(0))
            .when(ratio >= YELLOW_AT, F.lit(1))
            .otherwise(F.lit(2)))


def class_label(cls: Column) -> Column:
    """0 -> green, 1 -> yellow, 2 -> red, anything else null."""
    mapping = F.create_map(*[x for k, v in CLASS_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, cls)
