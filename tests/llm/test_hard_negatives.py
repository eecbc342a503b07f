"""Hard negatives against a brute-force version on generated vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxiflow.llm import hard_negatives as mining

VECTOR = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows):
    """Every anchor (id divisible by 5) scored against every vector, in Python integers."""
    whole = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label in rows}
    found = set()
    for a in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(x * y for x, y in zip(whole[a][0], v)), i) for i, (v, _) in whole.items() if i != a and len(v) == len(whole[a][0]))
        for p, positive in [(-s, i) for s, i in scores if whole[i][1] == whole[a][1]][:5]:
            hard = [(-s, i) for s, i in scores if whole[i][1] != whole[a][1] and 50 * p <= -100 * s <= 95 * p]
            found |= {(a, positive, k + 1, i, p, s) for k, (s, i) in enumerate(hard[:3])}
    return found


def clustered(n, length, scale=1.0, first=0):
    random = np.random.default_rng(n + length)
    centres = random.normal(size=(6, length))
    return [(first + i, (scale * (centres[i % 6] + random.normal(0, 0.5, length)).round(2)).tolist(), int(random.integers(3))) for i in range(n)]


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 9)
    rows = clustered(150, 8, scale) + clustered(30, 3, first=1000)
    rows += [(500 + i, rows[5][1], i % 2) for i in range(20)] + [(600, [0.0] * 8, 1), (601, [0.0] * 8, 2)]
    mined = mining.hard_negatives(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 5 == 0)
    found = [tuple(r) for r in mined.collect()]
    assert len(found) == len(set(found)) > 300 and set(found) == brute_force(rows)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.8, 0.0], 2)]
    odd = [(5, None, 1), (6, [], 1), (7, [None, 1.0], 1), (8, [float("nan"), 1.0], 2), (9, [float("inf"), 1.0], 2), (10, [1e300, 1.0], 2),
           (11, [0.8, 0.0], None), (None, [0.8, 0.0], 2), (0, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows + odd, VECTOR).selectExpr("*", "1 AS norm", "'x' AS anchor_id", "2 AS size")
    mined = mining.hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert [tuple(r) for r in mined.collect()] == [(0, 1, 1, 2, 65536, 204 * 256)]
    assert mining.hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
