import math

import numpy as np

from bazaarflow.llm.whitening import whitened


def coded(vector):
    return tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector)


def check(found, rows, counted):
    """Against numpy's covariance of the list that the fit takes."""
    good = {i: coded(v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(list(good.values()) if counted else sorted(set(good.values())), dtype=np.int64)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert {r.vec_id for r in found} == set(good) and len(found) == len(good) * fit.shape[1]
    signs = {}
    for r in found:
        away = [len(fit) * x - s for x, s in zip(good[r.vec_id], fit.sum(0).tolist())]
        value = np.array(away) / len(fit) @ axes[:, r.component - 1] / math.sqrt(values[r.component - 1])
        assert r.n == len(fit) and int(r.deviation) == sum(int(a) ** 2 for a in away)
        if abs(value) > 1e-3:
            signs.setdefault(r.component, set()).add(bool(value > 0) == (r.whitened > 0))
        assert abs(abs(value) - abs(r.whitened)) < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def vectors(spark):
    made = np.random.default_rng(1).normal(size=(60, 5)) @ np.diag([3, 2, 1, 0.5, 0.2])
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(100 + i, made[0].tolist()) for i in range(40)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [float("nan")] * 5), (203, [float("inf")] + [0.0] * 4)]
    return rows, spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, embedding array<float>, x int, low int")


def test_fit_takes_each_distinct_vector_once(spark):
    rows, table = vectors(spark)
    check(whitened(table).collect(), rows, counted=False)


def test_fit_weighted_by_rows(spark):
    rows, table = vectors(spark)
    check(whitened(table, by_rows=True).collect(), rows, counted=True)


def test_without_spread_there_are_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened(spark.createDataFrame([], schema)).collect() == []
    assert whitened(spark.createDataFrame([(1, None), (2, [])], schema)).collect() == []
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []


def test_large_deviations_are_exact(spark):
    far = 2.0 ** 39
    found = whitened(spark.createDataFrame([(1, [far, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>"))
    assert {r.vec_id: int(r.deviation) for r in found.collect()}[1] == (2 * 64 * int(far)) ** 2 + 64 ** 2
