"""Isotonic regression against the min-max formula of its solution."""

from __future__ import annotations

import numpy as np
import pytest

from featureworks.operators.calibration import isotonic_shares, pools
from featureworks.plans.scores import calibrate_model_scores


def _brute_force(n, pos):
    """The fit at i is the largest over starts of the smallest over ends of the share in between."""
    n, pos = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(pos)])
    k = len(n) - 1
    return [max(min((pos[b] - pos[a]) / (n[b] - n[a]) for b in range(i + 1, k + 1)) for a in range(i + 1)) for i in range(k)]


@pytest.mark.parametrize("blocks", [1, 4, 50])
def test_shares_match_brute_force(spark, blocks):
    chance = np.random.default_rng(blocks)
    rows, expected = [], {}
    for group, k in (("a", 90), ("b", 1), ("c", 40)):
        n = chance.integers(1, 6, k)
        pos = chance.binomial(n, np.linspace(0.1, 0.9, k) if group == "a" else 0.5)
        scores = np.sort(chance.choice(1000, k, replace=False)) / 7 - 30
        rows += [(group, float(s), int(a), int(b)) for s, a, b in zip(scores, n, pos)]
        expected |= {(group, s): p for s, p in zip(scores, _brute_force(n, pos))}
    counts = spark.createDataFrame(rows[::-1], "g string, score double, n long, pos long")
    found = {(r["g"], r["score"]): r["share"] for r in isotonic_shares(counts, "g", "score", blocks).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - expected[k]) < 1e-12 for k in found)


def test_pools_of_nothing_and_of_falling_shares():
    assert pools(np.zeros(0), np.zeros(0)).tolist() == []
    assert pools(np.array([1, 2, 1]), np.array([1, 1, 0])).tolist() == [0, 0, 0]
    assert pools(np.array([1, 2, 1]), np.array([0, 1, 1])).tolist() == [0, 1, 2]


def test_calibrated_models(spark, sf001):
    rows = calibrate_model_scores(spark, sf001).toPandas().sort_values(["model_name", "score"])
    assert len(rows)
    for _, model in rows.groupby("model_name"):
        assert model["probability"].is_monotonic_increasing and model["probability"].between(0, 1).all()
