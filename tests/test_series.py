"""Series helpers checked against brute force on small made-up data."""

from __future__ import annotations

import math
import random

import pytest

from spendlens.operators.series import exact_quantiles


def brute(values, num, den):
    ordered = sorted(values)
    k = max(-(-len(ordered) * num // den), 1)
    return ordered[k - 1]


@pytest.mark.parametrize("accuracy", [4, 50, 10_000])
def test_exact_quantiles_match_brute_force(spark, accuracy):
    rng = random.Random(accuracy)
    rows = []
    sizes = {"a": 1, "b": 2, "c": 10, "d": 997, None: 3000}
    for g, n in sizes.items():
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.randint(-5, 5), round(rng.uniform(-100, 1000), 2)]))))
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p50": (50, 100), "p90": (90, 100), "p99": (99, 100), "p10": (1, 10)}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs, accuracy).collect()}
    for g in sizes:
        values = [v for gg, v in rows if gg == g]
        assert got[g].n == len(values)
        for name, (num, den) in qs.items():
            assert math.isclose(got[g][name], brute(values, num, den)), (g, name)
