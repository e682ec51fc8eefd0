"""Hard negatives against a search over all pairs, and whitening against its definition."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwatch.llm.bidiagonal import right_singular
from orderwatch.llm.hard_negatives import mine_hard_negatives
from orderwatch.llm.whitening import whiten

SCHEMA = "vec_id long, label int, embedding array<float>, rank int"


def clustered(n, width, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(6, width))[rng.integers(6, size=n)] + 0.4 * rng.normal(size=(n, width))
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32), rng.integers(4, size=n)


def brute_negatives(rows, every):
    own = {i: (y, [math.floor(256 * float(c)) for c in v]) for i, y, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(own[a][1], own[b][1]))
    out = set()
    for a in own:
        if a % every:
            continue
        scored = sorted((-score(a, b), b) for b in own if b != a)
        for p, positive in [x for x in scored if own[x[1]][0] == own[a][0]][:5]:
            fits = [(s, b) for s, b in scored if own[b][0] != own[a][0] and 50 * -p <= 100 * -s <= 95 * -p]
            out |= {(a, positive, k + 1, b, -p, -s) for k, (s, b) in enumerate(fits[:3])}
    return out


@pytest.mark.parametrize("blocks", [(2048, 8192), (7, 60)])
def test_hard_negatives_match_all_pairs(spark, blocks):
    x, labels = clustered(300, 12, 4)
    x[20:30] = x[10]  # ties
    rows = [(i, int(y), [float(c) for c in v]) for i, (y, v) in enumerate(zip(labels, x))]
    # Odd rows: nulls in every column, non-finite components, a zero vector, a repeated row.
    odd = [(900, None, rows[0][2]), (901, 1, None), (902, 1, [None, 1.0]), (903, 1, [float("nan")] * 12), (904, 1, [float("inf")] * 12),
           (None, 1, rows[0][2]), rows[5], rows[10]]
    whole = [*rows, (910, 2, [0.0] * 12)]
    data = spark.createDataFrame([(*r, 7) for r in [*whole, *odd]], SCHEMA)
    got = mine_hard_negatives(data, F.col("vec_id") % 10 == 0, anchors_per_block=blocks[0], candidates_per_block=blocks[1]).collect()
    want = brute_negatives(whole, 10)
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


def test_singular_values_and_vectors():
    rng = np.random.default_rng(6)
    turn = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    thin = np.linalg.qr(rng.normal(size=(50, 24)))[0]
    flat = rng.normal(size=(60, 24))
    flat[:, 5], flat[:, 7] = 0, flat[:, 8]
    graded = rng.normal(size=(60, 24)) * 10.0 ** -np.arange(0, 6, 0.25)
    for m in (rng.normal(size=(60, 24)), flat, graded, thin * np.repeat([3, 2, 1], 8) @ turn, np.eye(24), np.zeros((24, 24))):
        r = np.linalg.qr(m, mode="r")
        squares, v = right_singular(r)
        want = np.linalg.svd(r)[1] ** 2
        sure = want > 1e-24 * want[0]
        assert squares[sure] == pytest.approx(want[sure], rel=1e-9)
        assert np.abs(v.T @ v - np.eye(24)).max() < 1e-11
        assert np.abs(r.T @ (r @ v) - v * squares).max() <= 1e-13 * max(want[0], 1)


def test_whitening_follows_its_definition(spark):
    x, _ = clustered(400, 10, 8)
    x[50:60] = x[49]
    odd = [(900, None, None, 0), (901, 1, [None] * 10, 0), (902, 1, [float("nan")] * 10, 0), (903, 1, [float("-inf")] * 10, 0)]
    rows = [(i, 1, [float(c) for c in v], 5) for i, v in enumerate(x)] + [(7, 1, [float(c) for c in x[7]], 5), (None, 1, [float(c) for c in x[8]], 5)]
    data = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    got = whiten(data, components=6).collect()
    own = np.array([[math.floor(64 * c) for c in v] for _, _, v, _ in rows])
    n, centred = len(own), own - own.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 6 * n
    for c in range(6):
        part = {r["vec_id"]: r for r in got if r["component"] == c + 1}
        want = centred @ vectors[:, -1 - c] / np.sqrt(values[-1 - c])
        sign = np.sign(want[0] * part[0]["whitened"])
        assert [part[i]["whitened"] * sign for i in range(400)] == pytest.approx(want[:400], abs=1e-8)
        assert part[3]["explained"] == pytest.approx(values[-1 - c] / values.sum()) and part[3]["identity_error"] < 1e-9
        assert part[3]["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(own[3], own.sum(axis=0)))
        assert part[3]["n"] == n


def test_whitening_without_variance(spark):
    flat = spark.createDataFrame([(1, 1, [1.0, 2.0], 0), (2, 1, [1.0, 2.0], 0)], SCHEMA)
    assert whiten(flat).count() == whiten(flat.limit(0)).count() == 0
    line = spark.createDataFrame([(i, 1, [float(i), 1.0], 0) for i in range(9)], SCHEMA)
    assert {r["component"] for r in whiten(line).collect()} == {1}
