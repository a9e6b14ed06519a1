"""Vector codes against plain computations."""

import math

import numpy as np
from pyspark.sql import functions as F

from courtflow.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """{id: (codes, error)} and codebooks, by comparing every part with every entry."""
    kept = sorted((i, [math.floor(x * 4096) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min((distance(part, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            held = {}
            for i in cut:
                held.setdefault(nearest(p, cut[i][p])[1], []).append(cut[i][p])
            for k, members in held.items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    final = {i: [nearest(p, cut[i][p]) for p in range(parts)] for i in cut}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in final.items()}, books


def test_nearest_entry_equals_all_distances():
    rng = np.random.default_rng(1)
    for high in (3, 50, 1 << 26):
        parts, entries = rng.integers(-high, high, (500, 4)), rng.integers(-high, high, (16, 4))
        entries[5] = entries[9]
        found, best = vector_codes.nearest_entries(parts, entries)
        every = ((parts[:, None] - entries[None]) ** 2).sum(2)
        assert (found == every.argmin(1)).all() and (best == every.min(1)).all()


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.standard_normal(8) * 0.1).round(2).tolist()) for i in range(300)]
    rows += [(i, rows[3][1]) for i in range(300, 350)]
    odd = [None, [], [1.0] * 3, [1.0] * 16, [math.nan] * 8, [math.inf] + [1.0] * 7, [None] + [1.0] * 7]
    table = [(i, v, "ab"[i % 2], 7) for i, v in rows] + [(400 + i, v, None, 7) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, label string, error int").repartition(3)
    coded, books = vector_codes.compress_vectors(vectors, parts=4, entries=6, rounds=3)
    want, plain_books = plain_codes(rows, 4, 6, 3)
    assert books.tolist() == plain_books
    assert {r.id: (r.codes, r.error) for r in coded.collect()} == want
    assert vector_codes.compress_vectors(vectors.limit(0))[0].count() == 0
    few, books = vector_codes.compress_vectors(vectors.where("vec_id < 3"), parts=4)
    assert books.shape == (4, 3, 2) and few.agg(F.sum("error")).first()[0] == 0


def test_errors_add_up_by_label(spark, small):
    rows = vector_codes.compressed_embeddings(spark, small).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()}
    total = {}
    for r in rows:
        total[labels[r.vec_id]] = total.get(labels[r.vec_id], 0) + r.error
    assert rows and all(r.label_error == total[labels[r.vec_id]] and len(r.code) == 16 for r in rows)
