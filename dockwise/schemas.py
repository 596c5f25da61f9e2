"""Declared schemas of the stored tables and landed inputs.

Every source is read with one of these; nothing infers types from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

AVAILABILITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("num_bikes_available", T.IntegerType()),
    T.StructField("num_docks_available", T.IntegerType()),
    T.StructField("is_installed", T.IntegerType()),
    T.StructField("is_renting", T.IntegerType()),
    T.StructField("is_returning", T.IntegerType()),
    T.StructField("last_reported", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])

PREDICTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("predicted_availability_class", T.IntegerType()),
    T.StructField("availability_prediction", T.StringType()),
    T.StructField("prediction_time", T.TimestampType()),
    T.StructField("horizon_hours", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

FEED_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PREDICTION_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "stations": STATIONS,
    "station_availability": AVAILABILITY,
    "predictions": PREDICTIONS,
    "feed_documents": FEED_DOCUMENTS,
    "prediction_payloads": PREDICTION_PAYLOADS,
    "later_status_documents": FEED_DOCUMENTS,
}

READING_COLUMNS = [f.name for f in AVAILABILITY.fields]
STATION_ATTRIBUTES = ["name", "lat", "lon", "capacity"]
OBSERVATION_COLUMNS = READING_COLUMNS + STATION_ATTRIBUTES
PREDICTION_COLUMNS = [f.name for f in PREDICTIONS.fields]
