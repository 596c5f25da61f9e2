"""Export of the station board as JSON documents.

Current mode writes one document per board row; predicted mode adds one per
latest forecast and refuses to run, writing nothing, when the forecast log is
empty. Times are RFC 3339 text and null fields are written as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
FORECAST_FIELDS = ["station_id", "predicted_availability_class", "availability_prediction",
                   "prediction_time", "horizon_hours", "created_at"]


def board_documents(board: DataFrame, latest: DataFrame | None) -> DataFrame:
    """(kind, station_id, json) rows for the board and, when given, the
    latest forecasts."""
    docs = board.select(F.lit("station").alias("kind"), "station_id",
                        F.to_json(F.struct(*board.columns), JSON_OPTIONS).alias("json"))
    if latest is not None:
        docs = docs.unionByName(latest.select(
            F.lit("prediction").alias("kind"), "station_id",
            F.to_json(F.struct(*FORECAST_FIELDS), JSON_OPTIONS).alias("json")))
    return docs


def export_board(board: DataFrame, latest: DataFrame, out: str, mode: str = "predicted") -> DataFrame:
    """Write the board documents as JSON Lines under ``out`` and return them."""
    if mode not in ("current", "predicted"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "predicted" and latest.isEmpty():
        raise ValueError("no forecasts to export in predicted mode")
    docs = board_documents(board, latest if mode == "predicted" else None)
    docs.write.mode("errorifexists").json(out)
    return docs.sparkSession.read.schema(docs.schema).json(out)
