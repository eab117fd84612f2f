"""Incremental extraction from source tables.

A source row is extracted when it was changed (``update_dt``) or, never
changed, created (``create_dt``) strictly after the feed's watermark. The
predicate is written in OR form so it pushes down to Parquet and JDBC scans;
the extracted ``update_dt`` falls back to ``create_dt``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import functions as LF


def changed_after(watermark: str | dt.datetime) -> F.Column:
    w = LF.ts_lit(watermark)
    return (F.col("update_dt") > w) | (F.col("update_dt").isNull() & (F.col("create_dt") > w))


def extract_changes(source: DataFrame, watermark: str | dt.datetime) -> DataFrame:
    """Rows created or changed strictly after the watermark, update_dt defaulted."""
    return (source.where(changed_after(watermark))
            .withColumn("update_dt", F.coalesce("update_dt", "create_dt")))


def source_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """All live keys of a source table, used to detect deletes (never collected)."""
    return source.select(*keys)


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A source table over JDBC; filters such as ``changed_after`` push down to it."""
    return spark.read.jdbc(url, table, properties=properties or {})
