"""Groups near-duplicate documents by MinHash.

A document is the set of its word shingles. Documents with the same set form a
class, and one of each class goes on. Universal hash functions give its minima;
bands of minima put similar classes into common buckets. Each bucket links its
members to its first one; pairs pass a check of their signatures and then of
their full sets. Components come from alternating large-star and small-star
steps. Where a bucket still holds members of several components, their full
sets are compared as well, so no link that a band has found is lost.

With these bands, a pair of similarity 0.8 shares no bucket once in a million.

Defined results for odd input: texts without words have an empty set and stay
alone; texts with fewer words than a shingle are one shingle; repeated rows of a
document are its copies; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table
from ledgerline.llm.text_hashes import mixed, spread, word_hashes
from ledgerline.session import materialize

SIMILARITY = 80  # per cent
BANDS, ROWS = 48, 6
# Pairs with a bucket's first document are dismissed early if their signatures agree less, as three in ten thousand
# do at similarity 0.8. Where that leaves documents apart, their full sets are compared.
LEAST_AGREEMENT = 0.72
BROADCAST_IDS = 1_000_000
# About how many documents of a neighbourhood are compared with as many others at a time.
TILE = 2000

_RANDOM = np.random.default_rng(99)
_FACTOR = (_RANDOM.integers(0, 2**31, (BANDS * ROWS, 1)) * 2 + 1).astype(np.uint32)
_SHIFT = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1)).astype(np.uint32)
_PLACE = (_RANDOM.integers(1, 2**62, 64) * 2 + 1).astype(np.uint64)
_CHUNK = 1 << 12


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of every text's distinct shingles of ``size`` words."""
    words, counts = word_hashes([(t or "").encode("utf-8", "replace") for t in texts])
    joined = sum((words[k:len(words) - size + 1 + k] * _PLACE[k] for k in range(size)), np.uint64(0)) \
        if len(words) >= size else words[:0]
    joined, end = mixed(joined), 0
    for n in counts.tolist():
        start, end = end, end + n
        if n >= size:
            yield np.unique(joined[start:end - size + 1])
        else:
            yield mixed((words[start:end] * _PLACE[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n))[:n]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([(low[i:i + _CHUNK] * _FACTOR + _SHIFT).min(axis=1) for i in range(0, len(low), _CHUNK)], axis=0)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: size and digest of its set, one byte of every minimum, and its bucket in every band."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.iloc[at:at + 256], []
                for doc_id, shingles in zip(part["doc_id"], shingle_sets(part["text"].tolist(), size), strict=True):
                    if len(shingles):
                        low = minima(shingles)
                        bands = (low.reshape(BANDS, ROWS) * _PLACE[:ROWS]).sum(axis=1, dtype=np.uint64)
                        buckets = mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                        rows.append((doc_id, len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(),
                                     low.astype(np.uint8).tobytes(), buckets))
                    else:
                        rows.append((doc_id, 0, None, None, None))
                yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "signature", "buckets"])

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, digest binary, signature binary, buckets array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                yield pd.DataFrame({"doc_id": part["doc_id"],
                                    "shingles": [s.tobytes() for s in shingle_sets(part["text"].tolist(), size)]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, shingles binary")


def _sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The full sets of the documents listed in ``ids``."""
    ids = materialize(ids, "candidates")
    # A list of known, small size spares the texts a shuffle.
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return materialize(_full_sets(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), size), "sets")


def _agree(a: bytes, b: bytes) -> bool:
    return np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) >= LEAST_AGREEMENT


def _similar(a: bytes, b: bytes) -> bool:
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILARITY * (len(a) + len(b) - common)


def _checked(pairs: DataFrame, content: DataFrame, column: str, test) -> DataFrame:
    """The pairs (a, b) whose contents pass the test."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[test(x, y) for x, y in zip(batch["x"], batch["y"], strict=True)], ["a", "b"]]

    side = lambda key, name: content.select(F.col("doc_id").alias(key), F.col(column).alias(name))
    return pairs.join(side("b", "y"), "b").join(side("a", "x"), "a").mapInPandas(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for links (a, b).

    Alternates large-star (a node's larger neighbours move to its smallest
    neighbour) and small-star (its smaller ones do), until stars are left.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        ways = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if large:
            ways = ways.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        else:
            ways = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        low = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = ways.join(low, "u")
        moved = (moved.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b")) if large else
                 moved.select(F.col("m").alias("a"), F.col("v").alias("b"))
                 .unionByName(low.select(F.col("m").alias("a"), F.col("u").alias("b"))))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "links")
    before, now = None, state(edges)
    while now != before:
        edges = materialize(star(star(edges, large=True), large=False), "links")
        before, now = now, state(edges)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))


def _links_of_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Links between a tile's visitors and its home rows of other components, exact on full sets.

    Rows hold how their set differs from the hub's. Two sets differ from each
    other where exactly one of them differs from the hub, so only differences
    that both have need counting, and an index of the home rows finds those.
    """
    home, visitors = tile[~tile["visits"]], tile[tile["visits"]]
    parts = [np.frombuffer(d, np.uint64) for d in home["difference"]]
    lengths = np.array([len(d) for d in parts])
    values, rows = np.concatenate(parts), np.repeat(np.arange(len(parts)), lengths)
    order = np.argsort(values)
    values, rows = values[order], rows[order]
    ids, component, n = (home[c].to_numpy() for c in ("doc_id", "component", "n"))
    links = [np.zeros((0, 2), np.int64)]
    for v in visitors.itertuples():
        own = np.frombuffer(v.difference, np.uint64)
        first = np.searchsorted(values, own)
        both = np.bincount(rows[spread(first, np.searchsorted(values, own, "right") - first)], minlength=len(parts))
        apart, total = len(own) + lengths - 2 * both, v.n + n
        near = ids[(100 * (total - apart) >= SIMILARITY * (total + apart)) & (component != v.component)]
        links.append(np.stack([np.minimum(near, v.doc_id), np.maximum(near, v.doc_id)], axis=1))
    return pd.DataFrame(np.concatenate(links), columns=["a", "b"])


def _across(placed: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Links between documents that share a bucket but are in different components.

    Buckets with the same largest component form one neighbourhood, whose hub is
    that component's first document. Its other documents visit all of its rows,
    in tiles of bounded size.
    """
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = (counts.groupBy("bucket").agg(F.count("*").alias("parts"),
                                          F.max_by("component", F.struct("n", "component")).alias("hub"))
             .where("parts > 1").select("bucket", "hub"))
    near = materialize(placed.join(split, "bucket").select("hub", "doc_id", "component").distinct(), "neighbours")
    sets = _sets_of(docs, near.select(F.explode(F.array("hub", "doc_id")).alias("doc_id")).distinct(), size)

    def differ(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                     for x, y in zip(batch["shingles"], batch["hub_shingles"], strict=True)]
            yield batch[["hub", "doc_id", "component"]].assign(
                n=[len(x) for x, _ in pairs],
                difference=[np.setxor1d(x, y, assume_unique=True).tobytes() for x, y in pairs])

    hubs = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    rows = near.join(sets, "doc_id").join(hubs, "hub").mapInPandas(
        differ, "hub long, doc_id long, component long, n long, difference binary")
    tiles = near.groupBy("hub").agg(F.ceil(F.count("*") / TILE).cast("int").alias("homes"),
                                    F.ceil(F.count_if(F.col("component") != F.col("hub")) / TILE).cast("int")
                                    .alias("calls"))
    rows = rows.join(tiles, "hub")
    place = lambda parts: F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    dealt = (rows.withColumns({"visits": F.lit(False), "home": place("homes"), "call": every("calls")})
             .unionByName(rows.where("component <> hub")
                          .withColumns({"visits": F.lit(True), "call": place("calls"), "home": every("homes")})))
    return dealt.groupBy("hub", "home", "call").applyInPandas(_links_of_tile, "a long, b long").distinct()


def group(docs: DataFrame, size: int = 5) -> DataFrame:
    """Every document with the size of its set, its component and whether it stays."""
    signed = materialize(signatures(docs, size), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    first = (signed.join(classes, (signed.doc_id == classes.class_id) & (signed.digest == classes.digest), "left_semi")
             .dropDuplicates(["doc_id"]))
    buckets = first.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("a")).where("n > 1").drop("n")
    members = materialize(buckets.join(shared, "bucket").select("bucket", "a", F.col("doc_id").alias("b")), "buckets")

    likely = materialize(_checked(members.where("a <> b").select("a", "b").distinct(), first, "signature", _agree),
                         "pairs")
    sets = _sets_of(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), size)
    links = materialize(_checked(likely, sets, "shingles", _similar), "similar")
    found = components(links)
    placed = (members.select("bucket", "b").join(found.withColumnRenamed("node", "b"), "b", "left")
              .select("bucket", F.col("b").alias("doc_id"), F.coalesce("component", "b").alias("component")))
    more = materialize(_across(materialize(placed, "placed"), docs, size), "similar")
    if not more.isEmpty():
        found = components(links.unionByName(more))
    return (signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """One document of each group, with its own columns."""
    kept = group(docs, size).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return group(read_table(spark, data_dir, "documents"), size=4)
