"""Hard negatives against a plain search over all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, part string, keys int"


def plain(rows, percent=80, positives=5, negatives=5):
    good = [(k, v, lab) for k, v, lab, *_ in rows
            if None not in (k, v, lab) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for key, vector, label in good:
        if key % 10:
            continue

        def score(other):
            return sum(a * b for a, b in zip(vector, other))

        ranked = sorted((-score(v), k, lab) for k, v, lab in good if k != key)
        for p, pos in [(-s, k) for s, k, lab in ranked if lab == label][:positives]:
            hard = [(k, -s) for s, k, lab in ranked
                    if lab != label and percent * p <= -100 * s <= 100 * p][:negatives]
            found += [(key, pos, i, k, p, s) for i, (k, s) in enumerate(hard, 1)]
    return sorted(found)


def odd_rows(seed, count):
    """Vectors of very different lengths, many of them close to others; made up for the test."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        if rows and draw.random() < 0.6:
            near = draw.choice(rows)[1]
            vector = [float(x + draw.randint(-2, 2)) for x in near]
        else:
            size = draw.choice([3, 30, 300])
            vector = [float(draw.randint(-size, size)) for _ in range(6)]
        rows.append((i, vector, draw.randint(0, 2), "x", 1))
    return rows


@pytest.mark.parametrize("bucket, growth", [(4096, 8), (16, 2)])
def test_same_as_comparing_all_pairs(spark, monkeypatch, bucket, growth):
    monkeypatch.setattr(hn, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(hn, "BLOCK_ROWS", bucket)
    monkeypatch.setattr(hn, "ROUND_GROWTH", growth)
    rows = odd_rows(3, 180)
    same = rows[20][1]
    rows += [(200 + i, same, i % 2, "x", 1) for i in range(30)]
    rows += [(300, None, 1, "x", 1), (310, [1.0, None], 1, "x", 1), (320, [float("nan")] * 6, 1, "x", 1),
             (330, [float("inf")] * 6, 1, "x", 1), (340, [5.0, 5.0], None, "x", 1), (None, same, 1, "x", 1),
             (350, [90.0, 9.0], 1, "x", 1), (360, [0.0] * 6, 1, "x", 1), (370, [], 2, "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hn.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_empty_table_and_lonely_anchors(spark):
    rows = spark.createDataFrame([(0, [1.0], 1, "x", 1), (1, [1.0], 2, "x", 1)], SCHEMA)
    assert hn.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0).count() == 0
    assert hn.mine_hard_negatives(rows.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_coordinate_ranges_exclude_only_low_scores():
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(500, 8))
    vectors *= draw.uniform(10, 11, 500)[:, None] / np.linalg.norm(vectors, axis=1, keepdims=True)
    bucket = hn.Bucket(hn.Pack(np.arange(500), np.zeros(500), vectors))
    anchors = vectors[:40] + 0.01
    bars = np.full(40, 95.0)
    sizes = []
    for anchor, bar, some in zip(anchors, bars, bucket.candidates(anchors, bars)):
        reach = set(np.flatnonzero(vectors @ anchor >= bar))
        assert some is None or reach <= set(some)
        sizes.append(500 if some is None else len(some))
    assert np.mean(sizes) < 100
