"""Scores documents by the labels of their nearest neighbours in a latent space.

A text is described by the frequencies of its trigrams, both of characters, hashed
to buckets, and of their shapes (lower case, capital, digit, kinds of punctuation,
...), and by how much it repeats itself. This works for any language. A singular value decomposition over
labelled documents gives the latent space. The labelled vectors, at most
``LABELLED`` of them, are broadcast; every document is compared with all of
them, block by block, and its nearest neighbours vote by their similarity.

Null and empty texts are all-zero vectors: no neighbour is near, so they get
the labelled documents' share of good ones, as does every document when nothing
is labelled (then one half). Repeated rows are scored one by one, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table

LABELLED = 4096
NEIGHBOURS = 15
LATENT = 32
BLOCK = 256
THRESHOLD = 0.7
# Weight of the repetition terms against the trigrams, whose squares sum to 1.
REPETITION = 1.0

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:'\"-", "!?",
          "#*$%&@^~", "|<>\\/", "()[]{}", "=+_"]
_SHAPE = np.full(256, 15, np.uint16)
_SHAPE[128:] = 14
for _kind, _characters in enumerate(_KINDS):
    _SHAPE[list(_characters.encode())] = _kind
SHAPES = 16**3
BUCKETS = 1024
# Weight of the hashed trigrams against those of shapes.
WORDING = 0.5
TERMS = SHAPES + BUCKETS + 2
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def terms(text: str | None) -> np.ndarray:
    """The weights of a text's terms."""
    row = np.zeros(TERMS, np.float32)
    if not text:
        return row
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if len(data) > 2:
        shape = _SHAPE[data]
        row[:SHAPES] = np.bincount(shape[:-2] * 256 + shape[1:-1] * 16 + shape[2:], minlength=SHAPES)
        code = _LOWER[data]
        mixed = (code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA77) ^ code[2:] * np.uint32(0xC2B2AE3D))
        row[SHAPES:-2] = np.bincount(mixed * np.uint32(0x27D4EB2F) >> np.uint32(22), minlength=BUCKETS)
        row /= len(data) - 2
        np.sqrt(row, out=row)
        row[SHAPES:-2] *= WORDING
    words = text.split()
    if len(words) > 1:
        pairs = list(zip(words, words[1:], strict=False))
        row[-2] = REPETITION * (1 - len(set(pairs)) / len(pairs))
        row[-1] = REPETITION * sum(a == b for a, b in pairs) / len(pairs)
    return row


def packed(row: np.ndarray) -> tuple[bytes, bytes]:
    """Places and weights of the terms that a text has, a small part of all."""
    places = np.flatnonzero(row).astype(np.uint16)
    return places.tobytes(), row[places].tobytes()


def unpacked(rows: list[tuple[bytes, bytes]]) -> np.ndarray:
    """The weights of all terms, one row per text."""
    full = np.zeros((len(rows), TERMS), np.float32)
    for row, (places, weights) in zip(full, rows, strict=True):
        row[np.frombuffer(places, np.uint16)] = np.frombuffer(weights, np.float32)
    return full


def latent_space(rows: np.ndarray) -> np.ndarray:
    """The map from terms to the leading right singular vectors, by subspace iteration."""
    size = min(LATENT, *rows.shape)
    basis = np.random.default_rng(5).standard_normal((rows.shape[1], size)).astype(np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return basis


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document; ``labels`` has doc_id and quality (0 or 1)."""
    spark = docs.sparkSession
    chosen = (labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([packed(terms(t)) for t in batch["text"]], columns=["places", "weights"])
            yield found.assign(quality=batch["quality"].to_numpy())

    known = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
             .select("quality", "text").mapInPandas(describe, "places binary, weights binary, quality long").collect())
    if known:
        rows = unpacked([(r["places"], r["weights"]) for r in known])
        space = latent_space(rows)
        model = (space, _unit(rows @ space), np.array([r["quality"] for r in known], np.float32))
    else:
        model = (np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    shared = spark.sparkContext.broadcast(model)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space, neighbours, quality = shared.value
        k, usual = min(NEIGHBOURS, len(quality)), float(quality.mean()) if len(quality) else 0.5
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                scores = np.full(len(part), usual)
                if k:
                    vectors = _unit(np.stack([terms(t) for t in part["text"]]) @ space)
                    cosines = vectors @ neighbours.T
                    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
                    weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0)
                    total = weights.sum(axis=1)
                    voted = (weights * quality[near]).sum(axis=1) / np.maximum(total, 1e-9)
                    scores = np.where(total > 1e-6, np.clip(voted, 0, 1), usual)
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": scores.astype(float)})

    return docs.select("doc_id", "text").mapInPandas(vote, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for measuring the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents, learning from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
