"""Watermark jobs: the next watermark of every feed, and which dated files load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import functions as LF
from ledgerline import schemas as S
from ledgerline.operators.watermarks import (file_feed_watermark, skip_decisions,
                                             table_feed_watermark, watermarks_frame)
from ledgerline.plans.storage import META, stored, write_watermarks
from ledgerline.session import scratch_folder
from ledgerline.sources.partitions import Warehouse
from ledgerline.sources.tables import BankTables


def feed_file_dates(t: BankTables) -> DataFrame:
    """Distinct (feed, file_dt) of the three file feeds."""
    return (t.terminals.select(F.lit(S.FEED_TERMINALS).alias("feed"), "file_dt")
            .unionByName(t.blacklist.select(F.lit(S.FEED_BLACKLIST).alias("feed"), "file_dt"))
            .unionByName(t.transactions.select(F.lit(S.FEED_TRANSACTIONS).alias("feed"), "file_dt"))
            .distinct())


def advance_watermarks_frame(t: BankTables, previous: DataFrame, run_dt: str | dt.date) -> DataFrame:
    parts = [table_feed_watermark(t.clients, S.FEED_CLIENTS, previous),
             table_feed_watermark(t.accounts, S.FEED_ACCOUNTS, previous),
             table_feed_watermark(t.cards, S.FEED_CARDS, previous),
             file_feed_watermark(t.terminals, S.FEED_TERMINALS, previous, run_dt),
             file_feed_watermark(t.blacklist, S.FEED_BLACKLIST, previous, run_dt),
             file_feed_watermark(t.transactions, S.FEED_TRANSACTIONS, previous, run_dt)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def advance_watermarks(spark: SparkSession, data_dir: str, run_dt: str = "2025-06-15",
                       table_feeds_at: str = "2025-06-10 00:00:00",
                       file_feeds_at: str = "2025-06-14 00:00:00", root: str | None = None) -> DataFrame:
    """Each feed's new load watermark after one processing date, as stored."""
    previous = watermarks_frame(spark, {**{f: table_feeds_at for f in S.TABLE_FEEDS},
                                        **{f: file_feeds_at for f in S.FILE_FEEDS}})
    wh, day = Warehouse(spark, root or scratch_folder(spark, "watermarks")), LF.as_date(run_dt)
    marks = advance_watermarks_frame(BankTables(spark, data_dir), previous, day).collect()  # one row per feed
    write_watermarks(wh, [(day, r["table_name"], r["max_update_dt"]) for r in marks])
    return stored(wh, META).where(F.col("run_dt") == LF.date_lit(day)).select("table_name", "max_update_dt")


RUN_SCHEMA = T.StructType([T.StructField("run_no", T.IntegerType(), False),
                           T.StructField("run_dt", T.DateType(), False)])


def runs_frame(spark: SparkSession, dates: list[str | dt.date]) -> DataFrame:
    return spark.createDataFrame([(i + 1, LF.as_date(d)) for i, d in enumerate(dates)], RUN_SCHEMA)


def default_runs() -> list[dt.date]:
    """Every period date in order, then two reruns of earlier dates."""
    return LF.date_range("2025-06-01", "2025-06-28") + [dt.date(2025, 6, 10), dt.date(2025, 6, 20)]


def skip_loaded_batches(spark: SparkSession, data_dir: str,
                        run_dates: list[str | dt.date] | None = None) -> DataFrame:
    """Per run and file feed: whether the dated file loads or is skipped."""
    runs = runs_frame(spark, run_dates or default_runs())
    return skip_decisions(runs, feed_file_dates(BankTables(spark, data_dir)))
