import numpy as np

from estatelake.llm import neighbours
from estatelake.llm.neighbours import nearest_neighbours


def test_equals_brute_force_with_ties_and_unusable_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    rows = rng.standard_normal((300, 8))
    rows[50:120] = rows[0]
    data = [(i, r.tolist()) for i, r in enumerate(rows)]
    bad = [(400, None), (405, [0.0] * 8), (410, [float("nan")] + [1.0] * 7), (415, [float("inf")] * 8),
           (420, [None] + [1.0] * 7), (425, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(data + bad, "vec_id bigint, embedding array<double>").repartition(5)
    for block in (neighbours.QUERY_BLOCK, 160):
        monkeypatch.setattr(neighbours, "QUERY_BLOCK", block)
        found = nearest_neighbours(vectors, "vec_id % 5 = 0", k=7).toPandas()
        assert set(found["query_id"]) == set(range(0, 300, 5))
        for query, part in found.groupby("query_id"):
            scores = (rows * rows[query]).sum(axis=1)
            order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
            assert part.sort_values("rank")["vec_id"].tolist() == order
            assert np.allclose(part.sort_values("rank")["score"], scores[order], atol=1e-12)


def test_products_of_long_vectors_stay_within_their_bounds():
    rows = np.random.default_rng(1).choice([-1.0, 1.0, 0.999], (40, 5000))
    rows[1] = rows[0]
    about, off = neighbours.Rounded(rows).products(neighbours.Rounded(rows))
    assert (np.abs(about - rows @ rows.T) <= off).all()


def test_few_candidates_and_empty_tables(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0])], "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(vectors, "vec_id = 0", k=5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 2.0), (2, 1, 2.0)]
    assert nearest_neighbours(vectors.limit(0), "true").count() == 0
