"""Whitening and hard negatives, checked against NumPy over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.llm import hard_negatives, whitening
from featureworks.llm.eigen import largest_eigenpairs
from featureworks.llm.hard_negatives import hilbert_keys, mine_hard_negatives
from featureworks.llm.whitening import fixed_point, whitened_components


def test_fixed_point_rejects_odd_entries(spark):
    rows = [(0, [0.5, -0.01]), (1, [float("nan")]), (2, [1.0, None]), (3, None), (4, [float("-inf")]), (5, [])]
    out = spark.createDataFrame(rows, "i int, v array<float>").select("i", fixed_point("v", 64).alias("v")).orderBy("i")
    assert [r["v"] for r in out.collect()] == [[32, -1], None, None, None, None, []]


@pytest.mark.parametrize("shape", [(64, 500), (200, 90), (300, 900)])
def test_eigenpairs_match_a_full_decomposition(shape):
    width, rows = shape
    x = np.random.default_rng(3).standard_normal((rows, width)) * np.repeat([3.0, 1.0], [width // 2, width - width // 2])
    matrix = x.T @ x / rows
    values, vectors = largest_eigenpairs(lambda block: matrix @ block, width, 20)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:20], rtol=1e-12)
    assert np.abs(matrix @ vectors - values * vectors).max() < 1e-12 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-13


def test_whitened_components_match_numpy(spark):
    chance = np.random.default_rng(1)
    x = np.floor(chance.standard_normal((400, 12)) * np.arange(3, 15)).astype(int) + 1_000_000
    x[300:] = x[0]  # a quarter of all rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None] * 12)]
    frame = spark.createDataFrame(rows, "id int, vector array<long>").withColumn("component", F.lit("taken"))
    out = whitened_components(frame, "id", 5).toPandas().sort_values(["id", "component"])
    assert len(out) == 2000 and set(out["n"]) == {400}
    offsets = 400 * x - x.sum(axis=0)
    assert out["deviation"].to_numpy()[::5].tolist() == (offsets**2).sum(axis=1).tolist()
    centred = offsets / 400
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :5]
    assert np.allclose(np.abs(out["whitened"].to_numpy().reshape(-1, 5)), np.abs(expected), atol=1e-9)
    assert np.allclose(out["explained"].to_numpy()[:5], values[::-1][:5] / values.sum())
    assert out["identity_error"].max() < 1e-10


def test_whitening_leaves_out_directions_without_variance(spark):
    frame = spark.createDataFrame([(i, [i % 2, 5, 3 * (i % 2)]) for i in range(10)], "id int, vector array<long>")
    assert {r["component"] for r in whitened_components(frame, "id").collect()} == {1}
    assert whitened_components(frame.withColumn("vector", F.array(F.lit(7))), "id").count() == 0
    assert whitened_components(frame.limit(0), "id").count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    frame = spark.createDataFrame([(0, [0]), (1, [4_000_000_000])], "id int, vector array<long>")
    assert [r["deviation"] for r in whitened_components(frame, "id").collect()] == [None, None]


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = [k.tobytes() for k in hilbert_keys(grid, 0, 7, 3)]
    assert len(set(keys)) == len(grid)
    path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def _by_brute_force(rows, anchors):
    found = set()
    rows = [r for r in dict.fromkeys((i, l, tuple(v)) for i, l, v in rows if i is not None and l is not None and v and None not in v)]
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(v, w)), i, l) for i, l, w in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found |= {(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1)}
    return found


def test_hard_negatives_match_brute_force_and_skip_blocks(spark, monkeypatch):
    chance = np.random.default_rng(2)
    centres = chance.integers(-60, 60, (12, 6))
    rows = [(i, int(chance.integers(3)), (centres[i % 12] + chance.integers(-9, 9, 6)).tolist()) for i in range(600)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(80)]  # copies under many ids: ties
    rows += rows[:5] + [(None, 1, [1] * 6), (2000, None, [1] * 6), (2001, 1, None), (2002, 1, [1, None])]
    frame = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    anchors = {i for i in range(0, 2003, 20)}
    out = mine_hard_negatives(frame, frame.where("id % 20 = 0"), block_rows=16)
    found = [tuple(r) for r in out.collect()]
    assert len(found) == len(set(found)) and set(found) == _by_brute_force(rows, anchors)

    where = hard_negatives.write_blocks(frame.dropna().where(F.size("vector") == 6), 16)
    read = []
    candidates = hard_negatives._candidates
    monkeypatch.setattr(hard_negatives, "_candidates", lambda name, width: read.append(name) or candidates(name, width))
    hard_negatives._mine(where, np.array([1]), np.array([rows[1][1]]), np.array([rows[1][2]]), 5, 3, (50, 95))
    assert 0 < len(set(read)) < spark.read.parquet(where.zones).count() / 2


def test_hard_negatives_of_nothing(spark):
    frame = spark.createDataFrame([(1, 0, [1, 2])], "id long, label int, vector array<long>")
    assert mine_hard_negatives(frame.limit(0), frame).count() == 0
    assert mine_hard_negatives(frame, frame).count() == 0
