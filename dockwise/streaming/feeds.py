"""The feed refresh as a stream over newly landed feed documents.

Every micro-batch runs the batch refresh job with the micro-batch id as its
batch number, against the dimension, id sequence and body ledger left by the
batches committed before it. A batch replayed after a restart rewrites its
own outputs, so no reading is lost or appended twice, and a document landed
again with an identical body is skipped through the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise import schemas
from dockwise.plans import refresh


def read_landed_documents(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(schemas.FEED_DOCUMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_feed_ingest(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                      base_stations: DataFrame, base_log: DataFrame, files_per_batch: int | None = 1,
                      processing_time: str | None = None):
    """Start the continuous refresh; ``processing_time`` (e.g. '15 minutes')
    polls for new documents, otherwise everything landed is processed once."""
    def each(batch: DataFrame, epoch: int) -> None:
        refresh.run_batch(spark, store_root, base_stations, base_log, batch, batch=epoch)

    writer = (read_landed_documents(spark, landing, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(each))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()
