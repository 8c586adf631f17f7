"""Hard negatives against brute force.  All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlake.llm.hard_negatives import SplitTree, mine_hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, rank int"


def brute(rows, is_anchor, positives=5, negatives=3):
    """Every expected row, worked out with Python's integers."""
    whole = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label, _ in rows
             if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a, (vector, label) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, vector, strict=True)), i, other == label)
                        for i, (v, other) in whole.items() if i != a and len(v) == len(vector))
        for s, p, _ in [r for r in scored if r[2]][:positives]:
            hard = [(n, i) for n, i, same in scored if not same and 50 * -s <= 100 * -n <= 95 * -s][:negatives]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [16384, 700])
def test_negatives_are_exact(spark, block_rows):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 10))
    rows = [(i, (centres[i % 6] + 0.4 * rng.standard_normal(10)).tolist(), int(rng.integers(0, 4)), 0) for i in range(1500)]
    rows += [(5000 + i, rows[0][1], i % 3, 0) for i in range(600)] + [rows[7]]
    rows += [(9000, None, 1, 0), (9001, [1.0] * 10, None, 0), (9002, [None] * 10, 1, 0), (9003, [float("nan")] * 10, 1, 0),
             (None, [1.0] * 10, 1, 0), (9006, [1.0, 2.0], 1, 0), (9009, [2.0, 1.0], 2, 0), (9012, [1.5, 2.0], 1, 0), (9015, [], 1, 0),
             (9018, [0.0] * 10, 1, 0), (9021, [-9.0] * 10, 77, 0)]
    df = spark.createDataFrame(rows, VECTORS)
    found = mine_hard_negatives(df, F.col("id") % 3 == 0, block_rows=block_rows).collect()
    assert sorted(map(tuple, found)) == brute(rows, lambda i: i % 3 == 0)
    assert mine_hard_negatives(df.limit(0), F.col("id") > 0).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(i, [2.0 ** 21 + i, 3.0 - i], i % 2, 0) for i in range(1, 12)]
    rows += [(20 + i, [(2.0 ** 21) * 0.7 + i / 256, 1.0], i % 2, 0) for i in range(8)]
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("id") < 4).collect()
    assert found and sorted(map(tuple, found)) == brute(rows, lambda i: i < 4)


def test_siblings_outside_the_window_are_left_out():
    rng = np.random.default_rng(9)
    rows = np.floor(100 * (np.eye(20)[rng.integers(0, 20, 8000)] + 0.02 * rng.standard_normal((8000, 20)))).astype(float)
    tree = SplitTree(rows)
    at, scores = tree.search(rows[:50], [-10 ** 9] * 50, [10 ** 9] * 50, 3, lambda q, r: q[:, None] != r)
    products = rows[:50] @ rows.T
    products[np.arange(50), np.arange(50)] = -1e9
    assert scores.tolist() == (-np.sort(-products, axis=1)[:, :3]).tolist()
    assert tree.scored < 0.4 * 50 * 8000
