"""Exact top-k search by inner product with sorted lists and score bounds.

Vectors are searched in blocks. A block has one sorted list per dimension, and a
query reads all lists from its better end: from the top where its component is
positive, from the bottom where it is negative. After each stretch, what was
read and the lists' present ends bound every candidate's score from below and
above. A query stops once no candidate outside its best k can reach them; then
only the candidates still in question get their final scores. The best of all
blocks are merged.

Components are turned into integers, so scores are exact and ties are decided
by the smaller id. Vectors that are null, empty or hold null or non-finite
components take no part. Shorter vectors count as padded with zeros. A query is
never its own neighbour; if its row is repeated, no row of its id is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table
from ledgerline.session import materialize

SCALE = 256
TOP = 5
QUERY_STEP = 50
BLOCK = 2048
QUERIES = 512  # searched in a block at a time
ROUND = 16384
# Shares of the lists read before the bounds are compared again.
DEPTHS = (0.25, 0.5)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the scaled integer components, as doubles, of every valid vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("double")).alias("v"))


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """The best k of a block's rows for every query, as (query id, row id, score)."""
    lists = np.sort(rows, axis=0)  # ascending: the top of a list is its end
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    own = query_ids[:, None] == ids[None, :]
    waiting, possible = np.arange(len(queries)), ~own
    for depth in DEPTHS:
        at = int(depth * len(rows))
        if k >= len(rows) or not len(waiting):
            break
        high, low = lists[len(rows) - 1 - at], lists[at]
        # Unread components are at most `high` or at least `low`, and never beyond the lists' far ends.
        upper = up[waiting] @ np.maximum(rows, high).T + down[waiting] @ np.minimum(rows, low).T
        lower = (up[waiting] @ np.where(rows >= high, rows, lists[0]).T
                 + down[waiting] @ np.where(rows <= low, rows, lists[-1]).T)
        lower[own[waiting]] = -np.inf
        bar = np.partition(lower, len(rows) - k, axis=1)[:, len(rows) - k]
        possible[waiting] &= upper >= bar[:, None]
        waiting = waiting[possible[waiting].sum(axis=1) > k]
    found = []
    for query, wanted, candidates in zip(query_ids.tolist(), queries, possible, strict=True):
        near = np.flatnonzero(candidates)
        scores = rows[near] @ wanted
        best = np.lexsort((ids[near], -scores))[:k]
        found += zip([query] * len(best), ids[near[best]].tolist(), scores[best].astype(np.int64).tolist(), strict=True)
    return found


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    for row, v in zip(matrix, vectors, strict=True):
        row[:len(v)] = v
    return matrix


def _search_round(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each block's best rows for a bounded number of queries, which every task gets."""
    asked = queries.toPandas()
    ids, wanted = asked["vec_id"].to_numpy(np.int64), asked["v"]
    shared = vectors.sparkSession.sparkContext.broadcast((ids, _matrix(wanted, max(map(len, wanted), default=0))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, wanted = shared.value
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                width = max(wanted.shape[1], *map(len, part["v"]))
                rows, row_ids = _matrix(part["v"], width), part["vec_id"].to_numpy(np.int64)
                for first in range(0, len(query_ids), QUERIES):
                    some = np.pad(wanted[first:first + QUERIES], ((0, 0), (0, width - wanted.shape[1])))
                    yield pd.DataFrame(search_block(some, query_ids[first:first + QUERIES], rows, row_ids, k),
                                       columns=["query_id", "vec_id", "score"])

    return vectors.mapInPandas(run, "query_id long, vec_id long, score long")


def search(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The k best rows of ``vectors`` for every row of ``queries``, both as `integer_vectors` gives them.

    Queries go to the vectors in rounds of about ``ROUND``, so that what is sent
    to every task stays bounded, and the vectors are never shuffled.
    """
    stored = materialize(vectors, "integer-vectors")
    rounds = max(1, -(-queries.count() // ROUND))
    found = [_search_round(stored, queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == i), k) for i in range(rounds)]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector whose id is divisible by ``QUERY_STEP``, the ``TOP`` others of highest inner product."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return search(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
