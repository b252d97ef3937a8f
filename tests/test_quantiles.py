"""Exact distributed quantiles against numpy's linear interpolation."""

from __future__ import annotations

import numpy as np

from wardflow.operators.quality import exact_quantiles


def test_exact_quantiles_match_numpy_on_skewed_and_tiny_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    # group "hot" is dominated by one repeated value; the others are tiny or spread out
    rows += [("hot", 5.0)] * 3000 + [("hot", float(v)) for v in rng.integers(0, 100, 500)]
    rows += [("one", 42.0)]
    rows += [("two", 1.0), ("two", 4.0)]
    rows += [("spread", float(v)) for v in rng.normal(0, 10, 2000).round(3)]
    rows += [("spread", None)] * 10
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    qs = (0.25, 0.5, 0.75)
    got = {r.g: (r.p25, r.p50, r.p75) for r in exact_quantiles(df, ["g"], "x", qs).collect()}
    for g in ("hot", "one", "two", "spread"):
        vals = np.array([x for k, x in rows if k == g and x is not None])
        expected = np.quantile(vals, qs, method="linear")
        np.testing.assert_allclose(got[g], expected, rtol=1e-12, atol=1e-12)
