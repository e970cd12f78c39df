"""Whitened embeddings against NumPy, on small made-up vectors with odd rows."""

import numpy as np

from lakefolio.llm.whitening import whiten


def test_matches_numpy_over_distinct_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(1500, 3)) @ draw.normal(size=(3, 6)) + draw.normal(size=6) + 0.1 * draw.normal(size=(1500, 6))).tolist()
    vectors[:400] = [vectors[0]] * 400
    rows = [(i // 2, v, "old") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 6, [1.0] * 5 + [None], [float("nan")] * 6, [1.0, float("-inf"), 0.0, 0.0, 0.0, 0.0], [1.0] * 5]
    table = spark.createDataFrame(rows + [(-1, v, "odd") for v in odd], "id int, v array<double>, component string").repartition(5)
    found = {}
    for r in whiten(table, "id", "v", components=3).collect():
        found.setdefault((r.id, r.component), []).append(r)

    x = np.floor(256 * np.array(vectors)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sum(map(len, found.values())) == 3 * len(x)
    for c in (1, 2, 3):
        w = (x - sums / n) @ axes[:, -c] / np.sqrt(values[-c])
        got = [found[i // 2, c] for i in range(len(x))]
        sign = np.sign(w[-1] * min(got[-1], key=lambda r: abs(abs(r.whitened) - abs(w[-1]))).whitened)
        for i, own in enumerate(got):
            deviation = sum(int(d) ** 2 for d in n * x[i] - sums)
            assert any(r.deviation == deviation and abs(r.whitened - sign * w[i]) < 1e-9 for r in own)
            assert own[0].n == n and abs(own[0].explained - values[-c] / values.sum()) < 1e-12 and own[0].identity_error < 1e-9


def test_few_or_no_vectors(spark):
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    assert whiten(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == []
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<float>")).collect()
    assert len(same) == 4 and all(r.whitened is None and r.deviation == 0 and r.n == 1 for r in same)
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<float>")).collect()
    assert sorted((r.component, abs(r.whitened) if r.whitened else None, r.explained) for r in line if r.component == 1) == [(1, 1.0, 1.0)] * 2
