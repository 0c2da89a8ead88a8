"""Model jobs against brute-force versions written from their definitions.

Each test takes its input rows from the DuckDB reference queries (parsing,
keyed sample), redoes the training as a plain NumPy loop over the rows, and
compares the job's output.  Nothing here calls the library's operators.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from featureworks.plans import svm
from featureworks.plans import reference_sql
from tests.compare import duckdb_rows


def _rows(sql: str, folder: str) -> list[dict]:
    cols, rows = duckdb_rows(sql, folder)
    return [dict(zip(cols, r)) for r in rows]


def _dense(r: dict) -> np.ndarray:
    x = np.zeros(int(r["size"]))
    for i, v in zip(r["indices"], r["feature_values"]):
        x[int(i)] = float(v)
    return x


def _in_train(key: int, fraction: float = 0.6, seed: int = 11) -> bool:
    digest = hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    return int(digest[:8], 16) < fraction * 2**32


def _gd_least_squares(x: np.ndarray, y: np.ndarray, iterations: int = 100, step: float = 1.0) -> np.ndarray:
    w = np.zeros(x.shape[1])
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, iterations + 1):
            grad = np.zeros_like(w)
            for xi, yi in zip(x, y):
                grad += 2.0 * (w @ xi - yi) * xi
            w = w - (step / math.sqrt(t)) * grad / len(y)
    return w


def _svm(x: np.ndarray, y: np.ndarray, iterations: int, reg: float, l1: bool = False) -> np.ndarray:
    s = 2.0 * y - 1.0
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        eta = 1.0 / math.sqrt(t)
        active = s * (x @ w) < 1.0
        g = -(s[active, None] * x[active]).sum(axis=0) / len(y)
        if l1:
            u = w - eta * g
            w = np.sign(u) * np.maximum(0.0, np.abs(u) - eta * reg)
        else:
            w = (1.0 - eta * reg) * w - eta * g
    return w


def _pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    pos, neg = scores[labels == 1.0], scores[labels == 0.0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = sum(float((p > neg).sum()) + 0.5 * float((p == neg).sum()) for p in pos)
    return wins / (len(pos) * len(neg))


def _close(a: float, b: float, rel: float = 1e-7) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


@pytest.mark.parametrize("l1", [False, True])
def test_svm_weights_match_subgradient_loop(spark, sf001, l1):
    train = [r for r in _rows(reference_sql("keyed_sample"), sf001) if r["dataset"] == "spam_terms"]
    one_each: dict[int, dict] = {}
    for r in train:
        if r["label"] is None or any(v is not None and math.isnan(v) for v in r["feature_values"]):
            continue
        one_each.setdefault(r["example_id"], r)
    x = np.array([_dense(r) for r in one_each.values()])
    y = np.array([float(r["label"]) for r in one_each.values()])
    if l1:
        want = _svm(x, y, 200, 0.1, l1=True)
        got_rows = svm.svm_l1_weights(spark, sf001).collect()
    else:
        want = _svm(x, y, 100, 1.0)
        got_rows = svm.svm_weights(spark, sf001).collect()
    got = {r["feature"]: r["weight"] for r in got_rows}
    assert sorted(got) == list(range(x.shape[1]))
    for j in range(x.shape[1]):
        assert math.isclose(got[j], want[j], rel_tol=1e-6, abs_tol=1e-9), j
    if l1:
        assert sum(1 for v in got.values() if v == 0.0) == int((want == 0.0).sum())


def test_embedding_svm_auc_matches_brute_force(spark, sf001):
    emb = _rows("SELECT vec_id, label, embedding FROM embeddings", sf001)
    usable = [
        r for r in emb
        if r["embedding"] is not None and r["label"] is not None and all(v is not None for v in r["embedding"])
    ]
    train = [r for r in usable if _in_train(r["vec_id"])]
    test = [r for r in usable if not _in_train(r["vec_id"])]

    def xy(rows):
        return (
            np.array([[float(v) for v in r["embedding"]] for r in rows]),
            np.array([1.0 if r["label"] >= 5 else 0.0 for r in rows]),
        )

    x, y = xy(train)
    w = _svm(x, y, 100, 1.0)
    xt, yt = xy(test)
    want = _pairwise_auc(xt @ w, yt)
    got = svm.embedding_svm_auc(spark, sf001).first()
    assert (got["n_train"], got["n_test"]) == (len(train), len(test))
    assert math.isclose(got["auc"], want, rel_tol=1e-9)


def test_exact_feature_quantiles_match_sorting(spark, sf001):
    from featureworks.plans import examples

    by_ds: dict[str, dict[int, np.ndarray]] = {}
    seen: set[int] = set()
    for r in _rows("SELECT example_id, dataset, size, indices, feature_values FROM examples", sf001):
        if r["example_id"] in seen:
            continue
        seen.add(r["example_id"])
        by_ds.setdefault(r["dataset"], {})[r["example_id"]] = _dense(r)
    want = {}
    for ds, rows in by_ds.items():
        x = np.array(list(rows.values()))
        for j in range(x.shape[1]):
            col = np.sort(x[:, j][~np.isnan(x[:, j])])
            m = len(col)
            for q in range(1, 100):
                want[(ds, j, q)] = None if m == 0 else float(col[math.ceil(q * m / 100) - 1])
    got = {(r["dataset"], r["feature"], r["q"]): r["value"] for r in examples.feature_quantile_bins_exact(spark, sf001).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


def test_synonyms_are_the_brute_force_nearest_words(spark, sf001):
    from featureworks.plans import word_vectors

    vectors = {r["word"]: np.array(r["vector"]) for r in word_vectors.word2vec_vectors(spark, sf001).collect()}
    got = [(r["word"], r["similarity"]) for r in word_vectors.word2vec_synonyms(spark, sf001).collect()]
    # The job's default query is the corpus's most frequent word.
    query = _top_word(spark, sf001)
    assert query in vectors and query not in {w for w, _ in got}
    q = vectors[query]
    sims = sorted(
        ((w, float(v @ q / (np.linalg.norm(v) * np.linalg.norm(q)))) for w, v in vectors.items() if w != query),
        key=lambda t: (-t[1], t[0]),
    )[:40]
    assert [w for w, _ in got] == [w for w, _ in sims]
    for (_, a), (_, b) in zip(got, sims):
        assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _top_word(spark, folder) -> str:
    from featureworks.plans.corpus import top_tokens

    return top_tokens(spark, folder, 1).first()["token"]
