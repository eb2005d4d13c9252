"""Hard negatives against multiplying everything out, on vectors made up for the tests."""

import math
import random

import pytest

from tidemark.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<double>, score string"


def made_up_vectors():
    r = random.Random(4)
    centres = [[r.gauss(0, 40) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(900):
        centre, scale = r.choice(centres), r.choice([0.2, 1, 1, 1, 3])
        rows.append((i, r.randrange(4), [float(math.floor(scale * (x + r.gauss(0, 15)))) for x in centre]))
    rows += [(1000 + i, i % 2, [30.0] * 8) for i in range(400)] + [(2000 + i, 9, [1.0, 2.0]) for i in range(3)]
    return rows + [(3000, 1, [0.0] * 8), (3001, 7, [1.0] * 8)]


def brute_force(rows, top=5):
    found = []
    for anchor, label, a in rows:
        if anchor % 20:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, own) for i, own, v in rows if len(v) == len(a) and i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:top]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:top]
            found += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [50, 8192])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(mining, "PART_ANCHORS", 30)
    rows = made_up_vectors()
    odd = [(20, None, [1.0] * 8), (None, 1, [1.0] * 8), (4000, 1, None), (4020, 1, []), (4040, 1, [None] * 8), (4060, 1, [math.nan] * 8)]
    rows = [x for x in rows if x[0] != 20]
    vectors = spark.createDataFrame([(*x, "x") for x in [*rows, *odd, rows[0]]], SCHEMA).repartition(3)
    found = mining.hard_negatives(vectors, vectors["vec_id"] % 20 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, empty["vec_id"] == 0).count() == 0
