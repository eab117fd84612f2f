"""Load watermarks: one timestamp per feed marking what has been loaded.

Table feeds advance to the latest change they staged; file feeds advance to
the date of the file they loaded. A file dated at or before its feed's
watermark is skipped, neither read nor moved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import functions as LF
from ledgerline import schemas as S

WATERMARK_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                                 T.StructField("max_update_dt", T.TimestampNTZType(), True)])


def initial_watermarks(spark: SparkSession, feeds=S.ALL_FEEDS) -> DataFrame:
    start = dt.datetime.fromisoformat(S.INITIAL_WATERMARK)
    return spark.createDataFrame([(f, start) for f in feeds], WATERMARK_SCHEMA)


def watermarks_frame(spark: SparkSession, values: dict[str, str | dt.datetime]) -> DataFrame:
    rows = [(k, dt.datetime.fromisoformat(v) if isinstance(v, str) else v)
            for k, v in values.items()]
    return spark.createDataFrame(rows, WATERMARK_SCHEMA)


def table_feed_watermark(source: DataFrame, feed: str, previous: DataFrame) -> DataFrame:
    """Largest change time strictly after the previous watermark, else the previous one."""
    prev = previous.where(F.col("table_name") == feed).select(F.col("max_update_dt").alias("_w"))
    changes = source.select(F.coalesce("update_dt", "create_dt").alias("_t"))
    newest = (changes.crossJoin(F.broadcast(prev)).where(F.col("_t") > F.col("_w"))
              .agg(F.max("_t").alias("_m")))
    return (prev.crossJoin(newest)
            .select(F.lit(feed).alias("table_name"),
                    F.coalesce("_m", "_w").alias("max_update_dt")))


def file_feed_watermark(files: DataFrame, feed: str, previous: DataFrame,
                        run_dt: str | dt.date) -> DataFrame:
    """The run date at 00:00 when the feed has a file for it after the watermark."""
    d = LF.as_date(run_dt)
    prev = previous.where(F.col("table_name") == feed).select(F.col("max_update_dt").alias("_w"))
    present = (files.where(F.col("file_dt") == LF.date_lit(d)).limit(1)
               .select(F.lit(1).alias("_has")))
    loaded = prev.join(present, how="left").select(
        F.lit(feed).alias("table_name"),
        F.when(F.col("_has").isNotNull() & (LF.ts_lit(d) > F.col("_w")), LF.ts_lit(d))
        .otherwise(F.col("_w")).alias("max_update_dt"))
    return loaded


def skip_decisions(runs: DataFrame, files_by_feed: DataFrame) -> DataFrame:
    """Per run and feed: 'load' or 'skip', starting from the initial watermark.

    Loads only move a watermark forward, and a skipped run never exceeds the
    watermark, so the watermark before a run is the latest earlier run date
    that had a file: a running max over the runs, per feed.
    """
    feeds = files_by_feed.select("feed").distinct()
    grid = runs.crossJoin(F.broadcast(feeds))
    has = files_by_feed.select("feed", F.col("file_dt").alias("run_dt"),
                               F.lit(True).alias("_has")).distinct()
    g = grid.join(has, ["feed", "run_dt"], "left").withColumn(
        "_has", F.coalesce("_has", F.lit(False)))
    w = (Window.partitionBy("feed").orderBy("run_no")
         .rowsBetween(Window.unboundedPreceding, -1))
    g = g.withColumn("_wm", F.max(F.when(F.col("_has"), F.col("run_dt"))).over(w))
    action = F.when(F.col("_has") & (F.col("_wm").isNull() | (F.col("run_dt") > F.col("_wm"))),
                    F.lit("load")).otherwise(F.lit("skip"))
    return g.select("run_no", "run_dt", "feed", action.alias("action"))
