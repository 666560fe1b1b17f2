import numpy as np
from pyspark.sql import functions as F

from opsframe.llm.neighbours import nearest


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32)) + 2 * rng.normal(size=(12, 32))[rng.integers(0, 12, 3000)]
    vectors[1000:1400] = vectors[5]  # copies: ties go to the smaller id
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    rows += [(5000, None, ""), (5050, [0.0] * 32, ""), (5100, [float("nan")] * 32, ""), (5150, [None] * 32, ""), (5200, [1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = nearest(table, F.col("vec_id") % 50 == 0, 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5].tolist()
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits / 300 > 0.98
    assert {r.query_id for r in got} == set(range(0, 3000, 50))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id") == 0, 5).collect()] == [(0, 1)]
    assert nearest(table.where("false"), F.col("vec_id") == 0, 5).count() == 0
