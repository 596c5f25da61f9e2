"""Spells in which riders could not take or return a bike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.history import HOUR, dedupe_readings
from dockwise.operators.quality import reading_reject_reason

KINDS = {"no_bikes": "num_bikes_available", "no_docks": "num_docks_available"}


def outage_spells(readings: DataFrame, max_gap_seconds: float = HOUR) -> DataFrame:
    """Longest runs of a station's times without bikes (``no_bikes``) or without
    free docks (``no_docks``). More than ``max_gap_seconds`` between two times
    ends a run.

    Readings of one station and time are its dock banks and are added up first,
    so a station's series has one row per poll, however many banks it has.
    """
    valid = dedupe_readings(readings).where(reading_reject_reason(readings).isNull())
    states = valid.groupBy("station_id", "recorded_at").agg(
        *[(F.sum(column) == 0).alias(kind) for kind, column in KINDS.items()])
    series = Window.partitionBy("station_id").orderBy("recorded_at")
    gap = F.unix_micros("recorded_at") - F.unix_micros(F.lag("recorded_at").over(series))
    close = F.coalesce(gap <= int(max_gap_seconds * 1_000_000), F.lit(False))
    begins = {f"_{kind}": F.col(kind) & ~(close & F.lag(kind, 1, False).over(series)) for kind in KINDS}
    marked = states.withColumns(begins)
    numbered = marked.withColumns({f"_{kind}": F.count_if(f"_{kind}").over(series) for kind in KINDS})
    out = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("out"), F.col(f"_{kind}").alias("spell"))
                    for kind in KINDS])
    return (numbered.select("station_id", "recorded_at", F.inline(out)).where("out")
            .groupBy("station_id", "kind", "spell")
            .agg(F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("ended_at"),
                 F.count(F.lit(1)).alias("n_times"))
            .drop("spell"))


OUTAGE_SPELLS_SQL = """
WITH r AS (SELECT DISTINCT * FROM station_availability
           WHERE station_id <> '' AND num_bikes_available >= 0 AND num_docks_available >= 0),
t AS (SELECT station_id, recorded_at, sum(num_bikes_available) AS bikes, sum(num_docks_available) AS docks,
             row_number() OVER (PARTITION BY station_id ORDER BY recorded_at) AS pos
      FROM r GROUP BY station_id, recorded_at),
k AS (SELECT station_id, recorded_at, pos, 'no_bikes' AS kind FROM t WHERE bikes = 0
      UNION ALL SELECT station_id, recorded_at, pos, 'no_docks' FROM t WHERE docks = 0),
b AS (SELECT *, CASE WHEN pos = lag(pos) OVER w + 1 AND recorded_at <= lag(recorded_at) OVER w + INTERVAL 1 HOUR
                     THEN 0 ELSE 1 END AS begins
      FROM k WINDOW w AS (PARTITION BY station_id, kind ORDER BY pos)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY station_id, kind ORDER BY pos) AS spell FROM b)
SELECT station_id, kind, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS n_times
FROM s GROUP BY station_id, kind, spell
"""
