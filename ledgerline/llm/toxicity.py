"""Scores texts for toxicity with subword vectors, so that unseen misspellings count too.

A word is the bag of its character n-grams, taken with a space at either end. Each
n-gram is hashed to a bucket that has a vector; the average over the bag goes through
a linear softmax. Vectors and softmax are trained together. A text is as toxic as its
most toxic word: an average over the whole text would drown an insult in a long one.
Labels belong to texts, so each training round takes the word of a text that looks
most toxic so far and moves its score towards the text's label.

The model is fitted on at most ``LABELLED`` labelled documents, those of smallest
hash; every document is scored over its whole text. Case doesn't count. Texts without
a word, null ones included, get the labelled documents' share of toxic ones (one half
if nothing is labelled), as does every text if only one label occurs. Repeated rows
are scored one by one, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table

LABELLED = 4096
SIZES = range(3, 7)  # of n-grams, in bytes
BUCKET_BITS = 17
DIMENSIONS = 6
ROUNDS = 30
# Rounds at first that take random words, before the scores say anything.
RANDOM_ROUNDS = 4
BATCH = 256
RATE = 0.05
THRESHOLD = 0.5
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)


def subwords(data: bytes) -> tuple[int, list[tuple[np.ndarray, np.ndarray]]]:
    """The number of words and, for each n-gram size, pairs of word number and bucket."""
    codes = np.frombuffer(b" " + data + b" ", np.uint8)
    space = _SPACE[codes]
    starts = space[:-1] & ~space[1:]
    word = np.cumsum(starts, dtype=np.int32) - 1  # at each place, the word that holds the next byte
    h = np.where(space, np.uint8(0x20), codes).astype(np.uint64)
    codes = h
    crosses = np.zeros(len(codes), bool)
    found = []
    for size in range(2, SIZES[-1] + 1):
        n = len(codes) - size + 1
        if n <= 0:
            break
        h = h[:n] * _MIX + codes[size - 1:]
        h ^= h >> np.uint64(31)
        crosses = crosses[:n] | (space[size - 2:size - 2 + n] if size > 2 else False)
        if size in SIZES:
            at = np.flatnonzero(~crosses)
            found.append((word[at], ((h[at] * _MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)))
    return int(starts.sum()), found


def word_scores(data: bytes, bucket_scores: np.ndarray) -> np.ndarray:
    """The average score of every word's n-grams."""
    n, found = subwords(data)
    total, count = np.zeros(n), np.zeros(n)
    for word, bucket in found:
        total += np.bincount(word, bucket_scores[bucket], n)
        count += np.bincount(word, minlength=n)
    return total / np.maximum(count, 1)


def _softmax(rows: np.ndarray) -> np.ndarray:
    rows = np.exp(rows - rows.max(axis=1, keepdims=True))
    return rows / rows.sum(axis=1, keepdims=True)


def train(texts: list[list[bytes]], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit on the distinct words of each text; returns every bucket's score and the bias."""
    random = np.random.default_rng(11)
    vocabulary = sorted({word for words in texts for word in words})
    number = {word: i for i, word in enumerate(vocabulary)}
    members = np.concatenate([[number[w] for w in words] for words in texts])
    owner, bucket = (np.concatenate(column) for column in zip(*subwords(b" ".join(vocabulary))[1], strict=True))
    bucket = bucket[np.argsort(owner, kind="stable")]
    lengths = np.bincount(owner, minlength=len(vocabulary))
    del number, owner
    begins = np.cumsum(lengths) - lengths
    sizes = np.array([len(words) for words in texts])
    text_starts = np.cumsum(sizes) - sizes

    vectors = (random.standard_normal((1 << BUCKET_BITS, DIMENSIONS)) * 0.05).astype(np.float32)
    weights = (random.standard_normal((DIMENSIONS, 2)) * 0.5).astype(np.float32)
    bias = np.zeros(2, np.float32)
    vector_steps = np.full((len(vectors), 1), 1e-4, np.float32)
    weight_steps = np.full_like(weights, 1e-4)
    for at_round in range(ROUNDS):
        if at_round < RANDOM_ROUNDS:
            seen = random.random(len(members))
        else:
            scores = np.add.reduceat((vectors @ (weights[:, 1] - weights[:, 0]))[bucket], begins) / lengths
            seen = scores[members]
        top = seen == np.repeat(np.maximum.reduceat(seen, text_starts), sizes)
        chosen = members[np.flatnonzero(top)[np.unique(np.repeat(np.arange(len(texts)), sizes)[top], return_index=True)[1]]]
        shuffled = random.permutation(len(texts))
        for rows in np.split(shuffled, range(BATCH, len(shuffled), BATCH)):
            words = chosen[rows]
            size = lengths[words]
            places = np.arange(size.sum()) + np.repeat(begins[words] - np.cumsum(size) + size, size)
            used, column = np.unique(bucket[places], return_inverse=True)
            bags = np.zeros((len(rows), len(used)), np.float32)
            np.add.at(bags, (np.repeat(np.arange(len(rows)), size), column), 1)
            bags /= np.maximum(size, 1)[:, None]
            hidden = bags @ vectors[used]
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), toxic[rows]] -= 1
            error /= len(rows)
            to_weights, to_vectors = hidden.T @ error, 100 * bags.T @ (error @ weights.T)
            # Steps shrink with what a weight has moved already.
            vector_steps[used] += (to_vectors**2).mean(axis=1, keepdims=True)
            vectors[used] -= RATE * to_vectors / np.sqrt(vector_steps[used])
            weight_steps += to_weights**2
            weights -= RATE * to_weights / np.sqrt(weight_steps)
            bias -= 5 * RATE * error.sum(axis=0)
    return vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0])


def _utf8(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def _blocks(texts: pd.Series) -> Iterator[tuple[list[int], list[bytes]]]:
    """Whole texts in blocks of about ``BLOCK_BYTES``; longer ones are cut between words."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        data, at = _utf8(text or ""), 0
        while at < len(data):
            end = data.find(b" ", at + BLOCK_BYTES)
            part = data[at:end] if end >= 0 else data[at:]
            at += len(part) + 1
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= BLOCK_BYTES:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def highest_scores(texts: pd.Series, bucket_scores: np.ndarray) -> np.ndarray:
    """The score of each text's most toxic word; minus infinity without a word."""
    best = np.full(len(texts), -np.inf)
    for rows, parts in _blocks(texts):
        scores = word_scores(b" ".join(parts), bucket_scores)
        counts = [len(part.split()) for part in parts]
        np.maximum.at(best, np.repeat(rows, counts), scores)
    return best


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; ``labels`` has doc_id and toxic (0 or 1)."""
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))

    def list_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "words": [b" ".join(sorted(set(_utf8(t or "").split()))) for t in batch["text"]]})

    known = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
             .mapInPandas(list_words, "doc_id long, toxic long, words binary")
             .groupBy("doc_id").agg(F.max(F.struct("words", "toxic")).alias("k")).select("doc_id", "k.*")
             .orderBy("doc_id").toPandas())
    share = float(known["toxic"].mean()) if len(known) else 0.5
    known = known[known["words"].str.len() > 0]
    if known["toxic"].nunique() < 2:
        return docs.select("doc_id", F.lit(share).alias("score"))
    bucket_scores, bias = train([bytes(w).split() for w in known["words"]], known["toxic"].to_numpy())

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = highest_scores(batch["text"], bucket_scores)
            scores = 1 / (1 + np.exp(-np.clip(best + bias, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.where(np.isfinite(best), scores, share)})

    return docs.select("doc_id", "text").mapInPandas(judge, "doc_id long, score double")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return score(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
