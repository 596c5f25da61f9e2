"""Time-ordered splits of labelled rows: a holdout with a one-horizon gap and
expanding-window folds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.times import interval
from dockwise.operators.labels import HORIZON_SECONDS
from dockwise.operators.positions import chunk_of, ordered_positions


TIME_ORDER = ("recorded_at", "station_id", "id")


def holdout_split(labelled: DataFrame, test_size: float = 0.2, order: tuple[str, ...] = TIME_ORDER,
                  gap_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Add ``position`` (0-based in ``order``) and ``split``: the first
    floor(n * (1 - test_size)) rows are 'train', the rest 'test'; train rows
    whose recorded_at + gap is later than the first test row's time are 'gap'."""
    positioned = ordered_positions(labelled, list(order), "position")
    n = positioned.count()
    cut = int(math.floor(n * (1 - test_size)))
    first_test = positioned.where(F.col("position") == cut).select("recorded_at").first()
    split = F.when(F.col("position") >= cut, F.lit("test"))
    if first_test is not None:
        split = split.when(F.col("recorded_at") + interval(gap_seconds) > F.lit(first_test[0]), F.lit("gap"))
    return positioned.withColumn("split", split.otherwise(F.lit("train")))


def from_place(rows: DataFrame, place: int) -> tuple[Column, Column | None]:
    """A condition that holds for the rows from ``place`` (0-based) on in ``TIME_ORDER``,
    and the time of the row there (None if there is none).

    Rows are counted by the hour, so only those of one hour are sorted.
    """
    hour, before = chunk_of(F.col("recorded_at"), 3600), 0
    for found, n in sorted(rows.groupBy(hour).count().collect()):
        if before + n > place:
            within = rows.where(hour == found).select(F.unix_micros("recorded_at").alias("at"), "station_id", "id")
            first = ordered_positions(within, within.columns, "_place").where(F.col("_place") == place - before).first()
            time = F.timestamp_micros(F.lit(first["at"]))
            start = F.struct(time, F.lit(first["station_id"]), F.lit(first["id"]).cast("long"))
            return F.struct(*TIME_ORDER) >= start, time
        before += n
    return F.lit(False), None


def with_holdout(labelled: DataFrame, test_size: float = 0.2, watched_share: float = 0.1,
                 gap_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Add ``split`` as ``holdout_split`` does, but no positions, so wide rows stay where
    they are. ``watched`` is true from the latest ``watched_share`` of the train rows on."""
    test, start = from_place(labelled, math.floor(labelled.count() * (1 - test_size)))
    split = F.when(test, F.lit("test"))
    if start is not None:
        split = split.when(F.col("recorded_at") + interval(gap_seconds) > start, F.lit("gap"))
    out = labelled.withColumn("split", split.otherwise(F.lit("train")))
    train = out.where(F.col("split") == "train")
    return out.withColumn("watched", from_place(train, math.floor(train.count() * (1 - watched_share)))[0])


def expanding_folds(train_rows: DataFrame, k: int, pos_col: str = "position") -> DataFrame:
    """``fold``, ``role`` rows for k expanding folds over rows numbered 0..m-1
    by ``pos_col``: with f = floor(m / (k + 1)), fold i trains on positions
    below (i+1)f and validates on [(i+1)f, (i+2)f). Other columns are kept."""
    m = train_rows.count()
    f = m // (k + 1)
    if f == 0:
        return train_rows.withColumn("fold", F.lit(None).cast("int")).withColumn(
            "role", F.lit(None).cast("string")).limit(0)
    block = F.floor(F.col(pos_col) / f).cast("int")
    first_fold = F.greatest(block - 1, F.lit(0))
    usable = train_rows.where(block - 1 <= k - 1)
    exploded = usable.withColumn("fold", F.explode(F.sequence(first_fold, F.lit(k - 1))))
    role = F.when(F.col("fold") == block - 1, F.lit("validate")).otherwise(F.lit("train"))
    return exploded.withColumn("role", role).where(F.col(pos_col) < (F.col("fold") + 2) * f)


def _holdout_sql() -> str:
    from dockwise.operators.labels import FUTURE_LABEL_ASOF_SQL
    return f"""
WITH l AS ({FUTURE_LABEL_ASOF_SQL}),
w AS (SELECT * FROM l WHERE availability_target IS NOT NULL
        AND recorded_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 30 DAY
        AND recorded_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'),
p AS (SELECT id, recorded_at, row_number() OVER (ORDER BY recorded_at, station_id, id) - 1 AS position,
             count(*) OVER () AS n FROM w),
c AS (SELECT *, floor(n * 0.8) AS cut FROM p),
ft AS (SELECT recorded_at AS t0 FROM c WHERE position = cut)
SELECT id, CAST(position AS BIGINT) AS position,
       CASE WHEN position >= cut THEN 'test'
            WHEN recorded_at + INTERVAL 6 HOUR > (SELECT t0 FROM ft) THEN 'gap' ELSE 'train' END AS split
FROM c
"""


HOLDOUT_SPLIT_SQL = _holdout_sql()

EXPANDING_FOLDS_SQL = f"""
WITH h AS ({HOLDOUT_SPLIT_SQL}),
t AS (SELECT id, position FROM h WHERE split = 'train'),
f AS (SELECT count(*) // 4 AS f FROM t),
folds AS (SELECT range AS fold FROM range(3))
SELECT CAST(fold AS INTEGER) AS fold, id,
       CASE WHEN position < (fold + 1) * f.f THEN 'train' ELSE 'validate' END AS role
FROM t, f, folds WHERE f.f > 0 AND position < (fold + 2) * f.f
"""
