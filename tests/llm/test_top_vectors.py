"""Vector search against the full table of scores."""

from __future__ import annotations

import math
import random

from ledgerline.llm import top_vectors


def test_search_equals_brute_force(spark):
    rng = random.Random(3)
    vectors = {i: [rng.gauss(0, 1) * (10 if i % 40 == 0 else 1) for _ in range(6)] for i in range(300)}
    vectors |= {300: vectors[7], 301: None, 302: [1.0, None, 0.0], 303: [math.nan] * 6, 304: []}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    valid = top_vectors.integer_vectors(rows)
    found = {}
    for r in top_vectors.search(valid, valid.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if i <= 300}
    for query in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i)
                        for i, v in whole.items() if i != query)
        assert found[query] == [(i, -s) for s, i in scores[:5]]
    assert top_vectors.search(valid.where("false"), valid.where("false")).count() == 0
