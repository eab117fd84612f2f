"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of the documents they got.

Documents without a ``doc_id`` get one of their own in the first stage, below all
others, so that every stage treats them as it does the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing, near_duplicates, packing, quality_classifier, secret_scan
from ledgerline.llm.tables import read_table
from ledgerline.session import materialize

# Twice the corpus's tokens: scarce sources repeat until the weights are met, and common ones still fit whole.
MIXTURE = mixing.Mixture(share=2, epochs=16)


def with_ids(docs: DataFrame) -> DataFrame:
    """The documents with a new, unused ``doc_id`` in place of each null."""
    ids = docs.agg(F.min("doc_id").alias("lowest"), F.count_if(F.col("doc_id").isNull()).alias("missing")).first()
    if not ids["missing"]:
        return docs
    new = F.lit(min(ids["lowest"] or 0, 0) - 1) - F.monotonically_increasing_id()
    # Stored, because the new ids depend on how the rows are read.
    return materialize(docs.withColumn("doc_id", F.coalesce("doc_id", new)), "identified")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs = with_ids(docs)
    labels = read_table(spark, sf_dir, "labels").where(~quality_classifier.held_out(F.col("doc_id")))
    good = quality_classifier.score(docs, labels).where(F.col("score") >= quality_classifier.THRESHOLD)
    return docs.join(good.select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
