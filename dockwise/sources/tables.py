"""Loading the stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import schemas


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``{folder}/{name}.parquet``).

    Columns are selected and cast to the declared schema, so later stages
    see exactly the documented types whatever the writer used.
    """
    schema = schemas.TABLES[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "stations")


def availability(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "station_availability")


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "predictions")


def feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "feed_documents")


def later_status_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Status documents that landed after ``feed_documents``."""
    return load(spark, folder, "later_status_documents")


def prediction_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "prediction_payloads")
