import numpy as np
import pytest

from spillway.llm import vector_search
from spillway.session import run_dir

SCHEMA = "vec_id long, embedding array<float>, vector string"


def plain_search(rows, k):
    """Compare every query with every vector."""
    kept = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) for i, v, _ in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for q in (i for i in kept if i % 20 == 0):
        order = sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)[:k]
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    return found


@pytest.mark.parametrize("n, group, ring, sample", [(700, 100, 16, 60), (15, 4096, 512, 2048), (600, 50, 7, 300)])
def test_results_match_a_plain_search(spark, monkeypatch, n, group, ring, sample):
    for name, value in (("GROUP", group), ("SAMPLE", sample)):
        monkeypatch.setattr(vector_search, name, value)
    source = np.random.default_rng(n)
    centres = source.normal(0, 1, (6, 8))
    rows = [(i, (centres[i % 6] * (1 + i % 3) + source.normal(0, 0.05, 8)).tolist() if i % 3 else [0.25] * 8, "x") for i in range(n)]
    rows += rows[:3] + [(None, [1.0] * 8, "no id")] * 2  # repeated queries count once
    rows += [(9000, None, ""), (9020, [], ""), (9040, [None] * 8, ""), (9060, [float("nan")] * 8, ""), (9080, [float("inf")] * 8, "")]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, SCHEMA))
    index, pivots = vector_search.build_index(vectors, run_dir(spark, "test"))
    found = vector_search.nearest(index, pivots, index.filter("vec_id % 20 = 0"), 20, ring).collect()
    assert {tuple(r) for r in found} == plain_search(rows, 20)


def test_empty_table(spark):
    vectors = vector_search.whole_vectors(spark.createDataFrame([], SCHEMA))
    index, pivots = vector_search.build_index(vectors, run_dir(spark, "test"))
    assert vector_search.nearest(index, pivots, index, 20).count() == 0
