"""Removes passages that the corpus holds already, by hashes of their sentences.

Texts are cut into units: sentences, and lines where they end sooner. Units are
normalised (lower case, white space collapsed) and hashed to 128 bits. The earliest
occurrence of a digest by ``doc_id`` and offset stays, and later ones count as
repeats. Single sentences and short lines also coincide by chance, so a repeat is
removed only within a passage: neighbouring repeats of ``PASSAGE`` characters or more
in all. What is removed is reported with its character offsets in the original text.

Characters are counted, not words, because some scripts have no spaces. Null and empty
texts have no units; documents without a ``doc_id`` are left as they are; an empty
table gives an empty result. Rows repeated with one ``doc_id`` count as one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table
from ledgerline.session import materialize

PASSAGE = 120
# A digest with at least this share of all units is joined by broadcast; there can't be more than its inverse.
FREQUENT = 1 / 2000
_UNIT = re.compile(r"[^\n.!?。！？]*[.!?。！？]+|[^\n.!?。！？]+")


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            place = 0
            for unit in _UNIT.finditer(text or ""):
                words = unit.group().lower().split()
                if words:
                    digest = blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest()
                    rows.append((doc_id, place, unit.start(), unit.end(), digest))
                    place += 1
        yield pd.DataFrame(rows, columns=["doc_id", "place", "start", "end", "digest"])


def repeated_units(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """One row per unit to remove: its offsets, and the document and offset of the one that stays."""
    units = materialize(docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(
        _hashed, "doc_id long, place long, start long, end long, digest binary"), "units")
    first = materialize(units.groupBy("digest").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"))
                        .where("copies > 1"), "repeated-digests")
    often = F.col("copies") >= FREQUENT * units.count()
    # All units of a frequent digest would meet in one task of a shuffled join.
    frequent = F.broadcast(first.where(often))
    repeats = (units.join(frequent, "digest")
               .unionByName(units.join(frequent.select("digest"), "digest", "left_anti").join(first.where(~often), "digest"))
               .where("doc_id != first.doc_id OR start != first.start").dropDuplicates(["doc_id", "place"]))
    in_order = Window.partitionBy("doc_id").orderBy("place")
    run = Window.partitionBy("doc_id", "_run")
    return (repeats.withColumn("_run", F.col("place") - F.row_number().over(in_order))
            .withColumn("_size", F.sum(F.col("end") - F.col("start")).over(run)).where(F.col("_size") >= passage)
            .select("doc_id", "start", "end", F.col("first.doc_id").alias("kept_doc_id"),
                    F.col("first.start").alias("kept_start"), "copies"))


def without_repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """The documents with their repeated passages cut out; other columns stay as they are."""
    cuts = repeated_units(docs, passage).groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    kept = F.aggregate(
        "_cuts", start,
        lambda done, cut: F.struct(
            F.concat(done["text"], F.substring("text", (done["at"] + 1).cast("int"),
                                               (cut["start"] - done["at"]).cast("int"))).alias("text"),
            cut["end"].alias("at")),
        lambda done: F.concat(done["text"], F.substring("text", (done["at"] + 1).cast("int"), F.length("text"))))
    return (docs.join(cuts, F.col("doc_id") == F.col("_doc_id"), "left")
            .withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(kept))
            .select(*docs.columns))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_units(read_table(spark, data_dir, "documents"))
