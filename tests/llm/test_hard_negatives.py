"""Hard negatives against scores computed one by one."""

import random

import pytest
from pyspark.sql import functions as F

from kontor.llm import hard_negatives

SCHEMA = "vec_id long, label int, v array<long>, score string"


def brute_force(rows, is_anchor):
    rows = [(i, label, v) for i, label, v, _ in rows if label is not None and v and len(v) == 6]
    found = []
    for anchor, own, query in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, label == own) for i, label, v in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2]][:5]:
            fitting = [(i, -n) for n, i, same in scored if not same and 30 * -positive <= 100 * -n <= 90 * -positive]
            found += [(anchor, positive_id, rank, i, -positive, n) for rank, (i, n) in enumerate(fitting[:10], 1)]
    return sorted(found)


def made_up(count, seed=1):
    """Vectors around a few centres, with copies, ties, short vectors and nulls."""
    draw = random.Random(seed)
    centres = [[draw.randrange(-40, 40) for _ in range(6)] for _ in range(8)]
    rows = []
    for i in range(count):
        centre = draw.choice(centres)
        vector = centres[0] if i % 3 == 0 else [c + draw.randrange(-9, 9) for c in centre]
        rows.append((i, draw.randrange(4), vector, "x"))
    return rows + [(count, None, centres[1], "x"), (count + 1, 1, None, "x"), (count + 2, 1, [1, 2], "x"), (count + 3, 1, [0] * 6, "x")]


@pytest.mark.parametrize("block, leaf", [(8_192, 128), (60, 4)])
def test_equals_brute_force(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "REQUESTS", block // 2)
    rows = made_up(400)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 9 == 0)


def test_search_skips_nodes_outside_the_window(monkeypatch):
    import numpy as np

    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rows = [r for r in made_up(2_000, seed=2) if r[1] is not None and r[2] and len(r[2]) == 6]
    vectors = np.array([r[2] for r in rows])
    tree = hard_negatives.CoverTree(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), vectors)
    query = vectors[1].astype(float)
    lowest, highest = (b[0] for b in hard_negatives.score_bounds(query[None], tree.centres, tree.radii, tree.sphere))
    for node, (start, end) in enumerate(tree.rows):
        scores = tree.vectors[start:end] @ query
        assert lowest[node] <= scores.min() and scores.max() <= highest[node]
    looked_at = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            looked_at.extend(range(rows.start, rows.stop))
            return np.asarray(self)[rows]

    best = np.sort(tree.vectors @ query)[::-1][:5]
    tree.vectors = tree.vectors.view(Counted)
    (_, scores), = tree.search(query, (lowest, highest), np.ones(len(rows), bool), [(-1 << 60, 1 << 60)], 5)
    assert scores.tolist() == best.tolist()
    assert len(looked_at) < len(rows) / 2


def test_tables_without_candidates(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1, 2], "x")], SCHEMA)
    assert hard_negatives.mine(alone, F.lit(True)).count() == 0
