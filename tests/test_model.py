import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockwise.operators import  prep


def test_medians_and_scales_of_filled_columns_match_numpy(spark):
    rng = np.random.default_rng(11)
    for present, missing in [(9, 0), (10, 3), (7, 6), (4, 9), (1, 2)]:
        values = rng.integers(0, 50, present).astype(float)
        rows = [(float(v),) for v in values] + [(None,)] * missing
        medians, scaler = prep.fit_numeric(spark.createDataFrame(rows, "v double"), ["v"])
        filled = np.concatenate([values, [np.median(values)] * missing])
        low, middle, high = np.quantile(filled, [0.25, 0.5, 0.75])
        assert medians["v"] == np.median(values)
        assert scaler["v"] == pytest.approx((middle, (high - low) or 1.0))


def test_anova_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"y": rng.integers(0, 3, 300), "x": rng.normal(size=300),
                        "z": rng.normal(size=300)})
    pdf["x"] += pdf["y"]
    scores = prep.anova_f_scores(spark.createDataFrame(pdf), "y", ["x", "z"])
    for col in ["x", "z"]:
        groups = [g[col].to_numpy() for _, g in pdf.groupby("y")]
        grand = pdf[col].mean()
        ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        f = (ssb / 2) / (ssw / (len(pdf) - 3))
        assert math.isclose(scores[col], f, rel_tol=1e-9)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.integers(0, 20, 500).astype(float), [np.nan] * 7])
    df = spark.createDataFrame(pd.DataFrame({"v": values})).withColumn(
        "v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    got = prep.exact_quantiles(df, ["v"], [0.25, 0.5, 0.75])["v"]
    want = np.quantile(values[~np.isnan(values)], [0.25, 0.5, 0.75])
    assert np.allclose(got, want)


def test_rank_ties_go_to_later_candidate():
    ranking = prep.rank_features({"a": 2.0, "b": 2.0000001, "c": None, "d": 5.0}, ["a", "b", "c", "d"])
    assert [(f, r) for f, _, r in ranking] == [("d", 1), ("b", 2), ("a", 3), ("c", 4)]
