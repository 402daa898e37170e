"""Top lists against a full sort of all pairs."""

import math
import random

from gridcast.llm import nearest


def test_query_equals_full_sort(spark, tmp_path, monkeypatch):
    pick = random.Random(3)
    vector = lambda: [pick.choice([-0.5, 0.03, 0.25, 1.0, pick.random()]) for _ in range(5)]
    same = vector()
    rows = [(k, same if k % 3 == 0 else vector(), 1) for k in range(0, 190)]
    rows += [(1000, None, 1), (1020, [1.0, None, 1.0, 0.0, 0.0], 1), (1021, [math.nan] * 5, None), (1040, [math.inf] * 5, 1), (None, vector(), 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    floats = spark.read.parquet(f"{tmp_path}/embeddings.parquet").where("vec_id < 1000").collect()
    steps = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in floats}
    want = set()
    for q in steps:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(steps[q], v)), i) for i, v in steps.items() if i != q)[:20]
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in nearest.nearest_vectors(spark, str(tmp_path)).collect()} == want
    monkeypatch.setattr(nearest, "BLOCK_COMPONENTS", 20)
    monkeypatch.setattr(nearest, "TILE_VECTORS", 16)
    monkeypatch.setattr(nearest, "TILE_QUERIES", 3)
    assert {tuple(r) for r in nearest.nearest_vectors(spark, str(tmp_path)).collect()} == want


def test_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0, 3.0])], "id long, vector array<double>")
    assert [tuple(r) for r in nearest.top_k(vectors.where("id = 0"), vectors, 5).collect()] == [(0, 1, 1, 2)]
    assert nearest.top_k(vectors.where("id = 9"), vectors, 5).count() == 0
    assert nearest.top_k(vectors, vectors.where("id = 9"), 5).count() == 0
