"""Preprocessing fitted on training rows: imputation, category codes, robust
scaling and ANOVA-based feature selection.

Every fitted statistic comes from an aggregate whose small result (a few
values per column) is brought to the driver and stored as a table in the
model bundle; applying the state is column arithmetic plus, for category
codes, a join. For exact quantiles a sample brackets each wanted rank, and
only the values inside the brackets are shuffled and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators.features import FEATURES
from dockwise.operators.positions import ordered_positions, running_total
from dockwise.session import materialize

# Numeric observation columns filled with their median.
MEDIAN_COLUMNS = ["num_bikes_available", "num_docks_available", "is_installed", "is_renting",
                  "is_returning", "lat", "lon", "capacity"]
# Candidate features in their fixed order: observation columns, the ratio,
# the 51 features and the current class.
CANDIDATES = (["num_bikes_available", "num_docks_available", "is_installed", "is_renting",
               "is_returning", "lat", "lon", "capacity", "availability_ratio"]
              + FEATURES + ["availability_target_current"])
TEXT_FEATURES = ["dow_hour_interaction"]
UNKNOWN_NAME = "unknown"

# Name-based defaults for a feature missing at scoring time, first match wins.
ALIGN_DEFAULTS = [(("ratio", "avg", "utilization"), 0.5), (("sin", "cos"), 0.0),
                  (("std", "volatility"), 0.1)]


# Quantiles ------------------------------------------------------------------

SAMPLE_ROWS = 20_000
Bracket = tuple[float | None, float | None]  # None: no limit

def _counts(df: DataFrame, columns: list[str]) -> tuple[int, dict[str, int]]:
    """The number of rows, and of non-null values per column that has any."""
    rows, *totals = df.agg(F.count(F.lit(1)), *[F.count(c) for c in columns]).first()
    return rows, {c: n for c, n in zip(columns, totals) if n}


def _brackets(sample: np.ndarray, ranks: list[float], margin: float) -> list[Bracket]:
    """For each rank, given as a share of the column, two sampled values that very likely have its value between them."""
    found, values = [], np.sort(sample[~np.isnan(sample)])
    for share in ranks:
        at, spread = share * len(values), margin * (1 + math.sqrt(len(values) * share * (1 - share)))
        low, high = math.floor(at - spread), math.ceil(at + spread)
        found.append((float(values[low]) if low >= 0 else None, float(values[high]) if high < len(values) else None))
    return found


def _values_at(df: DataFrame, wanted: set[tuple[str, int]], rows: int,
               totals: dict[str, int]) -> dict[tuple[str, int], float]:
    """The value at each wanted (column, rank), a few per column.

    A bounded sample brackets each rank. What lies below a bracket is counted, and
    only the values inside are shuffled and ranked. A rank that is not in its
    bracket after all is looked for again in a wider one.
    """
    found: dict[tuple[str, int], float] = {}
    columns = sorted({c for c, _ in wanted})
    if columns:
        share = min(1.0, SAMPLE_ROWS / rows)
        drawn = df.select(*[F.col(c).cast("double") for c in columns]).sample(share, 17).limit(2 * SAMPLE_ROWS).toPandas()
    margin = 4.0
    while len(found) < len(wanted):
        left = sorted(wanted - set(found))
        brackets: dict[tuple[str, Bracket], list[int]] = {}
        for c in columns:
            ranks = [rank for name, rank in left if name == c]
            firsts = [rank for rank in ranks if rank - 1 not in ranks]  # the next rank shares the bracket
            for rank, bracket in zip(firsts, _brackets(drawn[c].to_numpy(), [rank / totals[c] for rank in firsts], margin)):
                brackets.setdefault((c, bracket), []).extend({rank, rank + 1}.intersection(ranks))
        found |= _values_in(df, list(brackets.items()))
        margin *= 8
    return found


def _values_in(df: DataFrame, brackets: list[tuple[tuple[str, Bracket], list[int]]]) -> dict[tuple[str, int], float]:
    """The value at each rank that lies in its bracket.

    Tasks count the values below each bracket and each value inside it, all in one pass.
    """
    columns = sorted({c for (c, _), _ in brackets})

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = np.zeros(len(brackets), np.int64)
        for batch in batches:
            values = {c: column.drop_null().to_numpy() for c, column in zip(columns, batch.columns)}
            for i, ((c, (low, high)), _) in enumerate(brackets):
                x = values[c]
                under = x < low if low is not None else np.zeros(len(x), bool)
                below[i] += np.count_nonzero(under)
                inside, n = np.unique(x[~under if high is None else ~under & (x <= high)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), i, np.int32)), pa.array(inside), pa.array(n)],
                                                 ["bracket", "value", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(below), dtype=np.int32)),
                                          pa.nulls(len(below), pa.float64()), pa.array(below)], ["bracket", "value", "n"])

    counts = materialize(df.select(*[F.col(c).cast("double").alias(c) for c in columns])
                         .mapInArrow(tally, "bracket int, value double, n long")
                         .groupBy("bracket", "value").agg(F.sum("n").alias("n")))
    before = {r["bracket"]: r["n"] for r in counts.where("value IS NULL").collect()}
    ranked = materialize(running_total(counts.where("value IS NOT NULL"), ["bracket", "value"], "n", "_before"))
    starts = {r["bracket"]: r["start"] for r in ranked.groupBy("bracket").agg(F.min("_before").alias("start")).collect()}
    places = [(i, rank, starts[i] + rank - before[i]) for i, (_, ranks) in enumerate(brackets) if i in starts for rank in ranks]
    # A few rows per column, so broadcasting them is safe.
    places = F.broadcast(df.sparkSession.createDataFrame(places, "bracket int, rank long, place long"))
    hits = (ranked.join(places, "bracket")
            .where((F.col("place") >= F.col("_before")) & (F.col("place") < F.col("_before") + F.col("n")))
            .select("bracket", "rank", "value").collect())
    return {(brackets[r["bracket"]][0][0], r["rank"]): r["value"] for r in hits}


def _ranks(p: float, n: int) -> tuple[int, int]:
    return math.floor(p * (n - 1)), math.ceil(p * (n - 1))


def _quantile(p: float, n: int, value_at: Callable[[int], float]) -> float:
    lo, hi = _ranks(p, n)
    return value_at(lo) + (p * (n - 1) - lo) * (value_at(hi) - value_at(lo))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact quantiles (linear interpolation, nulls ignored) of each column;
    None for a column without values."""
    if not columns:
        return {}
    rows, totals = _counts(df, columns)
    at = _values_at(df, {(c, r) for c, n in totals.items() for p in probs for r in _ranks(p, n)}, rows, totals)
    return {c: [_quantile(p, totals[c], lambda r: at[c, r]) if c in totals else None for p in probs]
            for c in columns}


def fit_numeric(df: DataFrame, columns: list[str]) -> tuple[dict[str, float | None], dict[str, tuple[float, float]]]:
    """Medians for imputation, and centre and scale of the imputed columns,
    from the same few values of each column.

    Filling nulls puts copies of the median in the middle of the sorted column,
    so a rank of the imputed column is a rank of the original one, or the median.
    """
    rows, totals = _counts(df, columns)

    def original(c: str, rank: int) -> int | None:
        middle, filled = (totals[c] - 1) // 2, rows - totals[c]
        if rank <= middle:
            return rank
        return None if rank <= middle + filled else rank - filled

    wanted = {(c, r) for c, n in totals.items() for r in _ranks(0.5, n)}
    wanted |= {(c, original(c, r)) for c in totals for p in (0.25, 0.5, 0.75) for r in _ranks(p, rows)}
    at = _values_at(df, {(c, r) for c, r in wanted if r is not None}, rows, totals)
    medians: dict[str, float | None] = {}
    scaler = {}
    for c in columns:
        if c not in totals:
            medians[c], scaler[c] = None, (0.0, 1.0)
            continue
        median = medians[c] = _quantile(0.5, totals[c], lambda r: at[c, r])
        q25, q50, q75 = (_quantile(p, rows, lambda r: median if original(c, r) is None else at[c, original(c, r)])
                         for p in (0.25, 0.5, 0.75))
        scaler[c] = (q50, (q75 - q25) or 1.0)
    return medians, scaler


# Imputation -----------------------------------------------------------------

def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    return {c: v[0] for c, v in exact_quantiles(df, columns, [0.5]).items()}


def apply_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Cast each column to double and fill its nulls with the median (a
    column with no median stays null)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"),
                                         F.lit(m).cast("double") if m is not None else F.lit(None).cast("double"))
                           for c, m in medians.items()})


def fit_mode(df: DataFrame, column: str) -> str:
    """Most frequent non-null value; ties go to the smallest by code point;
    'unknown' when every value is null."""
    top = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc(column)).limit(1).collect())
    return top[0][column] if top else UNKNOWN_NAME


def apply_mode(df: DataFrame, column: str, mode: str) -> DataFrame:
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(mode)))


# Category codes ---------------------------------------------------------------

def fit_codes(df: DataFrame, column: str) -> DataFrame:
    """(value, code): 0-based rank of each distinct non-null value, sorted by
    code point."""
    values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return ordered_positions(values, ["value"], "code").withColumn("code", F.col("code").cast("int"))


def apply_codes(df: DataFrame, column: str, codes: DataFrame, out: str, n_known: int | None = None) -> DataFrame:
    """Replace ``column`` by its code in ``out``; a value not seen when fitting
    gets the code ``n_known`` (one past the known codes)."""
    if n_known is None:
        n_known = codes.count()
    mapping = codes.select(F.col("value").alias(f"_{out}_value"), F.col("code").alias(f"_{out}_code"))
    joined = df.join(mapping, df[column] == mapping[f"_{out}_value"], "left")
    code = F.when(F.col(column).isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(F.col(f"_{out}_code"), F.lit(n_known)))
    return joined.withColumn(out, code.cast("int")).drop(f"_{out}_value", f"_{out}_code")


# Robust scaling ---------------------------------------------------------------

def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    return df.withColumns({f"{c}{suffix}": (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                           for c, (m, s) in scaler.items()})


# ANOVA F and selection ---------------------------------------------------------

def _class_moments(df: DataFrame, label: str, columns: list[str]) -> list[dict]:
    """Per class: ``_n``, and mean ``m<i>`` and population variance ``v<i>`` of the i-th column."""
    def merge(a, b):
        n, step = a[0] + b[0], b[1] - a[1]
        return n, a[1] + step * b[0] / n, a[2] + b[2] + step ** 2 * a[0] * b[0] / n

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            classes = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            for y in np.unique(classes).tolist():
                part = x[:, classes == y]
                first = part[:, 0]  # so that a constant column has a deviation of exactly zero
                mean = first + (part - first[:, None]).mean(axis=1)
                new = part.shape[1], mean, ((part - mean[:, None]) ** 2).sum(axis=1)
                found[y] = merge(found[y], new) if y in found else new
        if found:
            yield pa.RecordBatch.from_pydict({"y": [float(y) for y in found], "n": [n for n, _, _ in found.values()],
                                              "mean": [m.tolist() for _, m, _ in found.values()],
                                              "squares": [s.tolist() for _, _, s in found.values()]})

    numbers = df.select(F.col(label).cast("double").alias("_y"),
                        *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(columns)])
    total: dict = {}
    for row in sorted(numbers.mapInArrow(moments, "y double, n long, mean array<double>, squares array<double>").collect()):
        new = row["n"], np.array(row["mean"]), np.array(row["squares"])
        total[row["y"]] = merge(total[row["y"]], new) if row["y"] in total else new
    return [{"_n": n, **{f"m{i}": m for i, m in enumerate(mean.tolist())},
             **{f"v{i}": s / n for i, s in enumerate(squares.tolist())}} for n, mean, squares in total.values()]


def anova_f_scores(df: DataFrame, label: str, columns: list[str]) -> dict[str, float | None]:
    """One-way ANOVA F of each column against the class label:
    F = (SSB / (k - 1)) / (SSW / (n - k)); None when undefined or SSW = 0.

    Tasks work out count, mean and summed squared deviation of every column for
    each class in their rows; these few rows are combined on the driver.
    """
    groups = _class_moments(df, label, columns)
    n = sum(g["_n"] for g in groups)
    k = len(groups)
    out: dict[str, float | None] = {}
    for i, c in enumerate(columns):
        if k < 2 or n <= k:
            out[c] = None
            continue
        mean = sum(g["_n"] * g[f"m{i}"] for g in groups) / n
        ssb = sum(g["_n"] * (g[f"m{i}"] - mean) ** 2 for g in groups)
        ssw = sum(g["_n"] * g[f"v{i}"] for g in groups)
        if ssw <= 0 or not math.isfinite(ssw):
            out[c] = None
            continue
        out[c] = (ssb / (k - 1)) / (ssw / (n - k))
    return out


def _round_sig(x: float, digits: int = 6) -> float:
    if x == 0 or not math.isfinite(x):
        return x
    return round(x, digits - 1 - int(math.floor(math.log10(abs(x)))))


def rank_features(scores: dict[str, float | None], order: list[str]) -> list[tuple[str, float | None, int]]:
    """(feature, F, rank): rank 1 is the highest F, null F last; ties of F
    rounded to 6 significant digits go to the later candidate."""
    pos = {f: i for i, f in enumerate(order)}
    keyed = sorted(order, key=lambda f: (scores[f] is None,
                                         -_round_sig(scores[f]) if scores[f] is not None else 0.0,
                                         -pos[f]))
    return [(f, scores[f], r + 1) for r, f in enumerate(keyed)]


@dataclass
class Analysis:
    ranking: list[tuple[str, float | None, int]]
    candidates: list[str]
    kept: list[str]

    @property
    def n_features(self) -> int:
        return len(self.kept)


def analyse_features(df: DataFrame, label: str, candidates: list[str] = CANDIDATES) -> Analysis:
    """Drop rows without a label, candidates null in every row, then rows with
    any null candidate, and score the remaining candidates by ANOVA F."""
    labelled = df.where(F.col(label).isNotNull())
    present = labelled.agg(*[F.count(c).alias(c) for c in candidates]).first()
    kept = [c for c in candidates if present[c] > 0]
    complete = labelled.dropna(subset=kept) if kept else labelled.limit(0)
    if not kept or complete.isEmpty():
        return Analysis([], candidates, [])
    scores = anova_f_scores(complete, label, kept)
    ranking = rank_features(scores, kept)
    return Analysis(ranking, candidates, kept)


def analysis_frame(spark: SparkSession, analysis: Analysis) -> DataFrame:
    rows = [(f, s, r, analysis.n_features) for f, s, r in analysis.ranking]
    return spark.createDataFrame(rows, "feature string, f_score double, rank int, n_features int")


def select_k_best(analysis: Analysis, k: int = 30) -> list[tuple[str, int, float | None]]:
    """(feature, position in candidate order, F) of the min(k, n) best
    features, in candidate order."""
    chosen = {f for f, _, r in analysis.ranking if r <= k}
    index = {f: i for i, f in enumerate(analysis.candidates)}
    score = {f: s for f, s, _ in analysis.ranking}
    return [(f, index[f], score[f]) for f in analysis.candidates if f in chosen]


def top_features(analysis: Analysis, k: int = 5) -> list[tuple[int, str, float]]:
    # Features that say the same have equal scores, apart from rounding that depends on the order of rows.
    scored = [(f, s) for f, s, _ in analysis.ranking if s is not None]
    best = sorted(scored, key=lambda t: (-_round_sig(t[1], 10), t[0]))[:k]
    return [(i + 1, f, s) for i, (f, s) in enumerate(best)]


# Alignment ---------------------------------------------------------------------

def align_default(name: str) -> float:
    for keys, value in ALIGN_DEFAULTS:
        if any(k in name for k in keys):
            return value
    return 0.0


def align_features(df: DataFrame, expected: list[str], keep: list[str] = ("id",)) -> DataFrame:
    """Columns ``keep`` then ``expected`` in order, as doubles (text that is
    not a number becomes null); an absent feature gets its name-based
    default."""
    cols = [F.col(c) for c in keep]
    for name in expected:
        if name in df.columns:
            cols.append(F.col(name).try_cast("double").alias(name))
        else:
            cols.append(F.lit(align_default(name)).cast("double").alias(name))
    return df.select(*cols)


# Fitted state -----------------------------------------------------------------

@dataclass
class PrepState:
    """Everything fitted on training rows, persisted as small tables."""
    medians: dict[str, float | None]
    name_mode: str
    dow_hour_codes: list[tuple[str, int]]
    scaler: dict[str, tuple[float, float]]
    selected: list[str]
    f_scores: dict[str, float | None] = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(c, v) for c, v in self.medians.items()], "column_name string, value double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/medians")
        spark.createDataFrame([(self.name_mode,)], "value string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/mode")
        spark.createDataFrame(self.dow_hour_codes, "value string, code int").coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/codes")
        spark.createDataFrame([(c, m, s) for c, (m, s) in self.scaler.items()],
                              "column_name string, centre double, scale double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
        spark.createDataFrame([(i, f, self.f_scores.get(f)) for i, f in enumerate(self.selected)],
                              "position int, feature string, f_score double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/selected")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PrepState":
        medians = {r["column_name"]: r["value"] for r in spark.read.parquet(f"{path}/medians").collect()}
        mode = spark.read.parquet(f"{path}/mode").first()["value"]
        codes = sorted((r["value"], r["code"]) for r in spark.read.parquet(f"{path}/codes").collect())
        scaler = {r["column_name"]: (r["centre"], r["scale"])
                  for r in spark.read.parquet(f"{path}/scaler").collect()}
        sel = sorted(spark.read.parquet(f"{path}/selected").collect(), key=lambda r: r["position"])
        return cls(medians, mode, codes, scaler, [r["feature"] for r in sel],
                   {r["feature"]: r["f_score"] for r in sel})


def fit_prep(train: DataFrame, label: str, k: int = 30, use_scaling: bool = True) -> PrepState:
    """Fit imputation, codes, scaling and selection on the training rows."""
    spark = train.sparkSession
    numeric = [c for c in CANDIDATES if c not in TEXT_FEATURES]
    medians, scaler = fit_numeric(train, numeric)
    mode = fit_mode(train, "name") if "name" in train.columns else UNKNOWN_NAME
    codes_df = fit_codes(train, "dow_hour_interaction")
    codes = sorted((r["value"], r["code"]) for r in codes_df.collect())
    coded = apply_codes(apply_medians(train, medians), "dow_hour_interaction",
                        F.broadcast(spark.createDataFrame(codes, "value string, code int")),
                        "dow_hour_interaction_code", len(codes))
    coded = coded.withColumn("dow_hour_interaction", F.col("dow_hour_interaction_code").cast("double"))
    scaler = scaler if use_scaling else {}
    prepared = apply_scaler(coded, scaler)
    analysis = analyse_features(prepared, label)
    chosen = [f for f, _, _ in select_k_best(analysis, k)]
    return PrepState(medians, mode, codes, scaler, chosen, {f: s for f, s, _ in analysis.ranking})


def apply_prep(df: DataFrame, state: PrepState, keep: list[str]) -> DataFrame:
    """Imputed, coded and scaled selected features (as doubles), with the
    ``keep`` columns carried through. Unseen day-hour keys get their own code."""
    spark = df.sparkSession
    out = apply_medians(df, state.medians)
    if "name" in out.columns:
        out = apply_mode(out, "name", state.name_mode)
    # At most one code per weekday and hour, so broadcasting them is safe.
    codes = F.broadcast(spark.createDataFrame(state.dow_hour_codes, "value string, code int"))
    out = apply_codes(out, "dow_hour_interaction", codes, "_dow_code", len(state.dow_hour_codes))
    out = out.withColumn("dow_hour_interaction", F.col("_dow_code").cast("double")).drop("_dow_code")
    out = apply_scaler(out, state.scaler)
    return out.select(*keep, *[F.col(f).cast("double").alias(f) for f in state.selected])


# Expected-result SQL (DuckDB) over the 30-day training observations.
def _obs_sql() -> str:
    from dockwise.operators.history import TRAINING_OBSERVATIONS_SQL
    return TRAINING_OBSERVATIONS_SQL


IMPUTE_MEDIAN_SQL = f"""
WITH o AS ({_obs_sql()}),
m AS (SELECT {', '.join(f'median({c}) AS m_{c}' for c in MEDIAN_COLUMNS)} FROM o)
SELECT o.id, {', '.join(f'coalesce(CAST(o.{c} AS DOUBLE), m.m_{c}) AS {c}' for c in MEDIAN_COLUMNS)}
FROM o, m
"""

_MODE_SQL = ("(SELECT name FROM o WHERE name IS NOT NULL GROUP BY name "
             "ORDER BY count(*) DESC, name LIMIT 1)")

IMPUTE_MODE_SQL = f"""
WITH o AS ({_obs_sql()})
SELECT id, coalesce(name, {_MODE_SQL}, 'unknown') AS name FROM o
"""

_SCALED = ["num_bikes_available", "num_docks_available", "capacity", "is_renting"]
ROBUST_SCALE_SQL = f"""
WITH o AS ({_obs_sql()}),
m AS (SELECT {', '.join(f'median({c}) AS m_{c}' for c in _SCALED)} FROM o),
i AS (SELECT o.id, {', '.join(f'coalesce(CAST(o.{c} AS DOUBLE), m.m_{c}) AS {c}' for c in _SCALED)} FROM o, m),
q AS (SELECT {', '.join(f'quantile_cont({c}, 0.25) AS a_{c}, quantile_cont({c}, 0.5) AS b_{c}, quantile_cont({c}, 0.75) AS c_{c}' for c in _SCALED)} FROM i)
SELECT i.id, {', '.join(f'(i.{c} - q.b_{c}) / CASE WHEN q.c_{c} - q.a_{c} = 0 THEN 1 ELSE q.c_{c} - q.a_{c} END AS {c}_scaled' for c in _SCALED)}
FROM i, q
"""


def _category_codes_sql() -> str:
    from dockwise.operators.features import feature_sql
    feats = feature_sql(["id", "name", "dow_hour_interaction"])
    return f"""
WITH o AS ({feats}),
n AS (SELECT id, coalesce(name, {_MODE_SQL}, 'unknown') AS name, dow_hour_interaction FROM o)
SELECT id, CAST(dense_rank() OVER (ORDER BY name) - 1 AS INTEGER) AS name_code,
       CAST(dense_rank() OVER (ORDER BY dow_hour_interaction) - 1 AS INTEGER) AS dow_hour_code
FROM n
"""


CATEGORY_CODES_SQL = _category_codes_sql()
