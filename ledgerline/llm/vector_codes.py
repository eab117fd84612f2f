"""Compresses vectors to one byte per part, with codebooks learnt from the vectors.

A vector is cut into equal parts, and each part is replaced by the number of its
nearest codebook entry. The codebooks start as the parts of the vectors with the
smallest ids and move to the mean of the parts assigned to them.

The nearest entry is found by equal-average search. Two parts whose component sums
differ by g are at least g * g / d apart in squared distance, d being the number of
components. So the entries are sorted by their sum and visited outwards from the
part's own sum until that bound strictly exceeds the best distance on both sides.
Ties go to the smaller entry number.

Components are turned into integers, so results don't depend on how rows are split;
they are exact for components up to about a million. Vectors that are null, empty or
hold null or non-finite components are dropped. Shorter vectors, and widths that the
number of parts doesn't divide, count as padded with zeros. Repeated rows are coded
one by one, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table
from ledgerline.session import materialize

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2


def integer_parts(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the scaled integer components of every valid vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") > 0) & finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double"))).alias("v"))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each part's nearest entry, and their squared distance."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entry_sums, sums = entries.sum(axis=1)[order], parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))
    right = np.searchsorted(entry_sums, sums)
    for at, step in ((right, 1), (right - 1, -1)):
        rows = np.arange(len(parts))
        at = at.copy()
        while True:
            inside = (at >= 0) & (at < len(order))
            rows, at = rows[inside], at[inside]
            gap = entry_sums[at] - sums[rows]
            near = gap * gap / parts.shape[1] <= best[rows]
            rows, at = rows[near], at[near]
            if not len(rows):
                break
            entry = order[at]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], entry[better]
            at = at + step
    return found, best


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of ``PARTS`` parts each."""
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(matrix, vectors, strict=True):
        row[:len(v)] = v
    return matrix.reshape(len(vectors), PARTS, width // PARTS)


def moved_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the floored mean of the parts nearest to it; unused entries stay."""
    size = codebooks.shape[2]
    width = PARTS * size

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            matrix = _matrix(batch["v"], width)
            for part in range(PARTS):
                entry, _ = nearest_entries(matrix[:, part], codebooks[part])
                counts[part] += np.bincount(entry, minlength=codebooks.shape[1])
                np.add.at(sums[part], entry, matrix[:, part])
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry],
                            **{f"s{i}": sums[part, entry, i] for i in range(size)}})

    columns = ["n", *[f"s{i}" for i in range(size)]]
    schema = ", ".join(f"{c} long" for c in ("part", "entry", *columns))
    moved = codebooks.copy()
    # One row per codebook entry at most.
    for row in (vectors.select("v").mapInPandas(totals, schema).groupBy("part", "entry")
                .agg(*[F.sum(c).alias(c) for c in columns]).collect()):
        moved[row["part"], row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return moved


def learnt_codebooks(vectors: DataFrame) -> np.ndarray:
    """The codebooks of all parts: part, entry, component."""
    width = vectors.agg(F.max(F.size("v"))).first()[0] or PARTS
    first = vectors.orderBy("vec_id", "v").select("v").limit(ENTRIES).toPandas()["v"]
    codebooks = _matrix(first, -(-width // PARTS) * PARTS).transpose(1, 0, 2)
    for _ in range(ROUNDS if len(first) else 0):
        codebooks = moved_codebooks(vectors, codebooks)
    return codebooks


def encoded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Adds ``code``, two hex digits per part, and ``error``, the squared distance to what it stands for."""
    width = PARTS * codebooks.shape[2]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = _matrix(batch["v"], width)
            found = [nearest_entries(matrix[:, part], codebooks[part]) for part in range(PARTS)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield batch[["vec_id", "label"]].assign(code=[row.tobytes().hex() for row in codes],
                                                    error=sum(distance for _, distance in found))

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInPandas(encode, f"vec_id long, label {label}, code string, error long")


def compress(vectors: DataFrame) -> DataFrame:
    """Every valid vector's code and error, its label's total error, and the codebooks' digest."""
    parts = materialize(integer_parts(vectors), "integer-vectors")
    codebooks = learnt_codebooks(parts)
    codes = materialize(encoded(parts, codebooks), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return compress(read_table(spark, data_dir, "embeddings"))
