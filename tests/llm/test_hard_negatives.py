import numpy as np
import pytest

from spillway.llm import hard_negatives
from spillway.llm.hard_negatives import Anchors, Codes, rotation
from spillway.llm.vector_search import whole_vectors


def plain(rows, positives=5, negatives=5):
    result = []
    vectors = {i: (label, np.array(v)) for i, label, v in rows}
    for anchor, (label, a) in vectors.items():
        if anchor % 10:
            continue
        scores = sorted((-int(a @ v), i, other) for i, (other, v) in vectors.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fitting = [(n, i) for n, i, other in scores if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            result += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting[:negatives], 1)]
    return sorted(result)


@pytest.mark.parametrize("width", [3, 70])
def test_negatives_are_those_of_comparing_all(spark, tmp_path, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "LEAST_GROUP", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    random = np.random.default_rng(width)
    rows = [(i, int(random.integers(0, 4)) if i > 200 else 1, random.integers(-20, 21, width).tolist()) for i in range(600)]
    rows += [(i, i % 3, [5] * width) for i in range(600, 640)] + [(640, 9, [0] * width)]  # ties, and a label by itself
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(3)
    found = hard_negatives.hard_negatives(table, "vec_id % 10 = 0", str(tmp_path))
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_intervals_hold_the_inner_products():
    random = np.random.default_rng(1)
    vectors, others = (np.floor(random.normal(size=(n, 100)) * random.choice([0, 1, 300], (n, 1))) for n in (50, 80))
    turned = rotation(128)
    low, high = Anchors(vectors, turned).intervals(Codes.of(others, turned))
    products = vectors @ others.T
    assert (low <= products).all() and (products <= high).all()
    lengths = np.sqrt((vectors ** 2).sum(1))[:, None] * np.sqrt((others ** 2).sum(1))
    assert (high - low <= 0.5 * lengths + 1e-6).all()


def test_rows_that_take_no_part(spark, tmp_path):
    nan = float("nan")
    rows = [(0, 1, [1.0, 2.0]), (0, 1, [1.0, 2.0]), (None, 1, [1.0, 2.0]), (1, None, [1.0, 2.0]), (2, 1, None), (3, 1, [nan, 1.0]), (4, 1, [1.0, None]),
            (5, 1, [1.0, 1.0]), (6, 2, [1.0, 1.0]), (6, 2, [1.0, 1.0]), (7, 2, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = hard_negatives.hard_negatives(whole_vectors(table, 256, ("label",)), "vec_id = 0", str(tmp_path / "some")).collect()
    assert [tuple(r) for r in found] == [(0, 5, 1, 6, 3 * 256 ** 2, 3 * 256 ** 2)]
    assert hard_negatives.hard_negatives(whole_vectors(table.limit(0), 256, ("label",)), "vec_id = 0", str(tmp_path / "none")).count() == 0
