"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.session import work_folder

SPACE = r"[\x20\x09-\x0D]+"  # ASCII white space, the only word separators here
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXT_BATCH_ROWS = 500


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder``, read as it is."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers a few hundred rows at a time, which
    bounds a worker's memory when texts are long."""
    if int(spark.conf.get(BATCH_CONF)) > TEXT_BATCH_ROWS:
        spark.conf.set(BATCH_CONF, str(TEXT_BATCH_ROWS))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared job folder and read it back.

    Cuts the lineage where a costly frame is used several times. The files are
    on storage that all executors share, so a lost executor loses nothing.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, null texts as empty ones, under fixed names."""
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), not_null(docs[f"`{text_col}`"]).alias("text"))


def not_null(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))
