"""Vector codes against k-means that compares every vector with every entry."""

from __future__ import annotations

import math
import random

import numpy as np

from barvault.llm import vector_codes as V


def brute_force(rows, parts=8, k=16, rounds=6):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.array([[math.floor(4096 * float(np.float32(x))) for x in r[1]] for r in kept], dtype=object).reshape(len(kept), parts, -1)
    books = [[list(p[part]) for p in points[:k]] for part in range(parts)]

    def nearest(part, x):
        return min(range(len(books[part])), key=lambda e: (sum((a - b) ** 2 for a, b in zip(x, books[part][e])), e))

    for _ in range(rounds):
        for part in range(parts):
            owners = [nearest(part, p[part]) for p in points]
            books[part] = [[sum(points[i][part][j] for i in own) // len(own) for j in range(points.shape[2])] if own else entry
                           for e, entry in enumerate(books[part]) for own in [[i for i, o in enumerate(owners) if o == e]]]
    out = {}
    for r, p in zip(kept, points):
        code = [nearest(part, p[part]) for part in range(parts)]
        out[r[0]] = ("".join(f"{c:02x}" for c in code), sum((a - b) ** 2 for part, c in enumerate(code) for a, b in zip(p[part], books[part][c])))
    return out, books


def test_codes_equal_brute_force_with_clusters_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(V, "CHUNK", 150)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(12)]
    rows = [(i, [c + rng.gauss(0, 0.05 if i % 3 else 0.8) for c in centres[i % 12]], i % 4 or None) for i in range(700)]
    rows += [(700 + i, rows[5][1], 9) for i in range(60)]
    rows += [(-1, None, 1), (-2, [None] * 16, 1), (-3, [math.nan] * 16, 1), (-4, [math.inf] + [0.0] * 15, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(3)
    codes, books = V.encode(table)
    out = {r.vec_id: r for r in V.with_label_error(codes).collect()}
    expected, expected_books = brute_force(rows)
    assert books.tolist() == expected_books
    assert {k: (r.code, r.error) for k, r in out.items()} == expected
    labels = {r[0]: r[2] for r in rows}
    for label in {r.label for r in out.values()}:
        total = sum(error for vec_id, (_, error) in expected.items() if labels[vec_id] == label)
        assert {r.label_error for r in out.values() if r.label == label} == {total}


def test_few_empty_and_uneven_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    few = spark.createDataFrame([(3, [1.0, 2.0], None), (1, [0.5] * 9, 2), (2, [], 2), (2, [1e30], 2)], schema)
    codes, books = V.encode(few)
    assert codes.count() == 4 and books.shape == (8, 4, 2)
    assert V.encode(few.where("vec_id = 0"))[0].collect() == []


def test_balls_hold_their_points_and_strike_out_only_beaten_entries():
    points = np.random.default_rng(1).normal(0, 900, (400, 4)).astype(int)
    order, balls = V._flat_tree(points, 0)
    assert sorted(order) == list(range(400)) and len(balls) > 20
    entries = points[:16]
    distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    for _, _, _, start, stop, radius, centre, total in balls:
        own = order[start:stop]
        assert (np.sqrt(((points[own] - centre) ** 2).sum(axis=1)) <= radius + 1e-6).all() and (points[own].sum(axis=0) == total).all()
        mask = V._still_possible(np.ones((1, 16), bool), centre[None], np.array([radius]), entries)[0]
        assert mask[distance[own].argmin(axis=1)].all()
