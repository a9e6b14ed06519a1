"""Ranked search against plain computations."""

import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from courtflow.llm import search
from courtflow.llm.common import plain_words


def plain_search(docs, queries, top):
    """Scores of all documents for all queries, one by one."""
    held = [(i, Counter(plain_words(t or ""))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    many, words = sum(n > 0 for n in sizes), sum(sizes)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(plain_words(text or ""))
    rows = []
    for item, terms in asked.items():
        scored = []
        for (doc, counts), n in zip(held, sizes):
            score = 0
            for t in terms & set(counts):
                w = math.floor(1000 * math.log((2 * many + 2) / (2 * sum(t in c for _, c in held) + 1)))
                score += w * (1000000000 * counts[t] // (1000 * counts[t] + 8 * (10 + 90 * n * many // words)))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, r, doc, -s) for r, (s, _, _, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(1)
    words = ["the", "of", "Ab", "ñu", "x1", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(r.choice(words[: r.randrange(1, len(words) + 1)]) for _ in range(n))
    docs = [(i, text(r.randrange(60))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(400, 460)]  # copies: equal scores
    docs += [(None, docs[7][1]), (3, docs[7][1]), (500, None), (501, ""), (502, "…!"), (503, "w1 " * 20_000)]
    queries = [(i, text(12)) for i in range(30)] + [(40, docs[7][1]), (40, "w59"), (41, None), (42, "!"), (43, "unseen"), (None, "w1 w2")]
    return docs, queries


@pytest.mark.parametrize("shard", [40, 100_000])
def test_best_documents_equal_all_scores(spark, rows, shard, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", shard)
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows[0]], "doc_id long, text string, n int, score string").repartition(3)
    queries = spark.createDataFrame(rows[1], "item_id long, text string")
    for chars in (search.QUERY_CHARS, 500):
        found = search.search(docs, queries, top=5, query_chars=chars).collect()
        assert sorted(map(tuple, found), key=str) == plain_search(*rows, 5)
    assert search.search(docs.limit(0), queries).count() == search.search(docs, queries.limit(0)).count() == 0


def test_no_accumulator_for_documents_that_cannot_rank():
    # Document 0 holds the rare term, all hold the common one.
    shard = search.Shard(np.full(50, 4), np.array([2] + [1] * 49), np.array([0, 1] + [1] * 49), np.ones(51, np.int64), 50, 200)
    scores = shard.scores([(0, 3000), (1, 5)], 0, 1)
    assert scores[0] > 0 and not scores[1:].any()


def test_search_equals_sql(spark, small):
    for name in ("documents", "benchmark"):
        duckdb.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{small}/{name}.parquet'")
    want = duckdb.sql(search.SEARCH_SQL).df().values.tolist()
    assert sorted(map(list, search.search_benchmark(spark, small).collect())) == sorted(want) and want
