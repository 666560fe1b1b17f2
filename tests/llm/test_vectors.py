"""Hard negatives and groups of near vectors against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsframe.llm import negatives, pivots
from opsframe.llm.negatives import Anchors, codes, hard_negatives, index_vectors
from opsframe.llm.pivots import near_vectors

RNG = np.random.default_rng(5)
ODD = [(9000, None, 1), (9100, [float("nan")] * 24, 1), (9200, [None] * 24, 1), (9300, [1.0], 2), (9400, [float("inf")] + [0.0] * 23, 1), (9500, [], 1)]
SCHEMA = "vec_id long, embedding array<double>, label int, row string, score string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "extra", None) for r in rows], SCHEMA)


def brute_negatives(rows):
    whole = [(i, np.floor(256 * np.array(v)), label) for i, v, label in rows]
    found = []
    for n, (anchor, v, label) in enumerate(whole):
        if anchor % 10:
            continue
        ranked = sorted((-int(w @ v), i, at) for at, (i, w, _) in enumerate(whole) if at != n)
        same = [(i, -s) for s, i, at in ranked if whole[at][2] == label][:5]
        for positive, score in same:
            hard = [(i, -s) for s, i, at in ranked if whole[at][2] != label and 80 * score <= -100 * s <= 100 * score][:5]
            found += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_PER_PASS", 15)
    vectors = RNG.normal(size=(400, 24)) + RNG.normal(size=(6, 24))[RNG.integers(0, 6, 400)]
    vectors[100:160] = vectors[10]  # ties
    vectors[200] = 0
    rows = [(i, v.tolist(), int(RNG.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [rows[20], rows[20], rows[33]]
    got = hard_negatives(table(spark, [*rows, *ODD, (9600, rows[0][1], None)]), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows)


def test_intervals_hold_every_score(spark):
    rows = [(i, (RNG.normal(size=70) * 10.0**RNG.integers(-3, 4)).tolist(), 0) for i in range(200)]
    index = codes(index_vectors(table(spark, rows), 70).toArrow())
    low, high = Anchors(index.part(slice(0, 50))).intervals(index)
    scores = index.vector @ index.vector[:50].T
    assert (low <= scores).all() and (scores <= high).all()


def test_few_and_no_labelled_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.9, 0.0], 2)]
    is_anchor = F.col("vec_id") == 0
    assert [tuple(r) for r in hard_negatives(table(spark, rows), is_anchor).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    for few in ([], rows[:1], rows[:2], ODD, rows[1:]):
        assert hard_negatives(table(spark, few), is_anchor).count() == 0


def brute_groups(rows):
    ids = np.array([r[0] for r in rows])
    unit = np.array([r[1] for r in rows])
    unit /= np.abs(unit).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = ids.copy()
    for _ in rows:
        label = np.array([label[n].min() for n in near])
    return {int(i): (int(n.sum()) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, near, label)}


@pytest.mark.parametrize("list_rows", [8192, 7])
def test_groups_of_near_vectors_equal_brute_force(spark, monkeypatch, list_rows):
    monkeypatch.setattr(pivots, "LIST_ROWS", list_rows)
    centers = RNG.normal(size=(40, 32))
    vectors = np.repeat(centers, 10, 0) + RNG.normal(size=(400, 32)) * RNG.choice([0.02, 0.1, 0.15], (400, 1))
    vectors[50:90] = vectors[3]
    vectors[90] = vectors[3] * 1e200
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors[RNG.permutation(400)])]
    odd = [*ODD, (9600, [0.0] * 32, 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table(spark, rows + odd)).collect()}
    assert got == brute_groups(rows) | {r[0]: (0, r[0], True) for r in odd}


def test_recall_at_the_threshold(spark):
    """Pairs whose cosine is just above the threshold are the hardest to find."""
    first, other = RNG.normal(size=(2, 4000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    for cosine, least in ((0.951, 0.95), (0.97, 0.99), (0.949, 0)):
        both = np.concatenate([first, cosine * first + np.sqrt(1 - cosine**2) * other])
        links = near_vectors(table(spark, [(i, v.tolist(), 0) for i, v in enumerate(both)])).where("n_links > 0").count()
        assert links >= 2 * 4000 * least if least else links == 0


def test_repeated_ids_and_empty_tables(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    got = near_vectors(table(spark, [(5, a, 0), (5, a, 0), (3, b, 0), (None, b, 0)])).collect()
    assert sorted(map(tuple, got), key=repr) == [(3, 1, 3, True), (5, 1, 5, True), (5, 1, 5, True), (None, 1, 3, False)]
    for rows in ([], ODD[:1]):
        assert near_vectors(table(spark, rows)).count() == len(rows)
