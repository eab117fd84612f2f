"""Loads of single feeds into a warehouse of their own, each with all of its steps.

A load refuses an empty source, lists what it rejects, writes its rows, and sets the
feed's watermark last. The result is read back from the stored table. Files dated at
or before the watermark are skipped, so a load can be run again or go on later with
the same ``root``; without one, it starts a new warehouse.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import functions as LF
from ledgerline import schemas as S
from ledgerline.operators.histories import Batches
from ledgerline.operators.merge import append_unseen, refuse_empty
from ledgerline.plans.blacklist import blacklist_fact_frame, blacklist_load_rejects
from ledgerline.plans.checks import terminal_rejects_frame
from ledgerline.plans.dimensions import (DimensionLoad, empty_like, load_accounts_frame, load_cards_frame,
                                         load_clients_frame, terminal_versions)
from ledgerline.plans.fraud import PERIOD_END, PERIOD_START
from ledgerline.plans.storage import (BLACKLIST, DIMENSIONS, FACT, clear_unfinished, stored, watermarks, write_rows,
                                      write_watermarks)
from ledgerline.plans.transactions import FACT_COLUMNS, checked_lines_frame, first_passing_lines
from ledgerline.session import in_parallel, materialize, scratch_folder
from ledgerline.sources.partitions import Warehouse
from ledgerline.sources.tables import BankTables


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_folder(spark, "feed"))


# --------------------------------------------------------------------------- source tables


def _store_dimension(wh: Warehouse, feed: str, load: DimensionLoad, run_dt: str) -> DataFrame:
    spec, day = DIMENSIONS[feed], LF.as_date(run_dt)
    rejected = load.rejected.select(F.lit(feed).alias("table_name"), F.col(spec.key[0]).alias("key_value"), "reasons",
                                    LF.date_lit(day).alias("load_dt"))
    clear_unfinished(wh, (day,))
    in_parallel(partial(write_rows, wh, spec.name, load.dimension.withColumn("snapshot_dt", LF.date_lit(day))),
                partial(write_rows, wh, "quarantine_dimensions", rejected))
    write_watermarks(wh, [(day, feed, load.watermark.first()["max_update_dt"])])
    return stored(wh, spec.name).where(F.col("snapshot_dt") == LF.date_lit(day)).select(*spec.names)


def load_clients_incremental(spark: SparkSession, data_dir: str, watermark: str = f"{PERIOD_START} 00:00:00",
                             run_dt: str = PERIOD_END, root: str | None = None) -> DataFrame:
    """One run's client changes, merged into the prior client dimension."""
    t = BankTables(spark, data_dir)
    refuse_empty(t.clients, "bank_clients")
    load = load_clients_frame(t.clients, t.warehouse_clients, watermark)
    return _store_dimension(_warehouse(spark, root), S.FEED_CLIENTS, load, run_dt)


def load_accounts_incremental(spark: SparkSession, data_dir: str, run_dt: str = PERIOD_END,
                              root: str | None = None) -> DataFrame:
    """First load of the account dimension into an empty warehouse."""
    t = BankTables(spark, data_dir)
    refuse_empty(t.accounts, "bank_accounts")
    load = load_accounts_frame(t.accounts, t.clients, empty_like(spark, S.DIM_ACCOUNTS))
    return _store_dimension(_warehouse(spark, root), S.FEED_ACCOUNTS, load, run_dt)


def load_cards_incremental(spark: SparkSession, data_dir: str, run_dt: str = PERIOD_END,
                           root: str | None = None) -> DataFrame:
    """First load of the card dimension into an empty warehouse."""
    t = BankTables(spark, data_dir)
    refuse_empty(t.cards, "bank_cards")
    load = load_cards_frame(t.cards, t.accounts, empty_like(spark, S.DIM_CARDS))
    return _store_dimension(_warehouse(spark, root), S.FEED_CARDS, load, run_dt)


# --------------------------------------------------------------------------- dated files


def _new_files(wh: Warehouse, feed: str, files: DataFrame, through: str) -> tuple[DataFrame, Batches]:
    """The rows of the files after the feed's watermark, and their dates."""
    after = watermarks(wh)[feed].date()
    rows = files.where((F.col("file_dt") > LF.date_lit(after)) & (F.col("file_dt") <= LF.date_lit(through)))
    dates = tuple(sorted(r[0] for r in rows.select("file_dt").distinct().collect()))  # one row per file
    clear_unfinished(wh, dates)
    return rows, Batches(dates)


def _finish(wh: Warehouse, feed: str, batches: Batches, writes: dict[str, DataFrame]) -> None:
    in_parallel(*[partial(write_rows, wh, table, rows) for table, rows in writes.items()])
    write_watermarks(wh, [(date, feed, dt.datetime.combine(date, dt.time())) for date in batches.dates])


def load_terminals_snapshot(spark: SparkSession, data_dir: str, through: str = PERIOD_END,
                            root: str | None = None) -> DataFrame:
    """The terminal dimension after merging every daily snapshot through a date."""
    wh, spec = _warehouse(spark, root), S.DIM_TERMINALS
    before = stored(wh, spec.name)
    last = watermarks(wh)[S.FEED_TERMINALS].date()
    rows, batches = _new_files(wh, S.FEED_TERMINALS, BankTables(spark, data_dir).terminals, through)
    if batches.dates:
        unused = spark.createDataFrame([], "key_value string, batch int")
        before = before.where(F.col("snapshot_dt") == LF.date_lit(last)).select(*spec.names)
        versions = terminal_versions(rows, before, unused, batches)
        rejected = terminal_rejects_frame(rows).select(
            F.lit(S.FEED_TERMINALS).alias("table_name"), F.col("terminal_id").alias("key_value"), "reasons",
            F.col("file_dt").alias("load_dt"))
        _finish(wh, S.FEED_TERMINALS, batches, {
            spec.name: versions.withColumn("snapshot_dt", F.explode(F.transform(batches.each("born", "gone"), batches.date))),
            "quarantine_dimensions": rejected})
        last = batches.dates[-1]
    return stored(wh, spec.name).where(F.col("snapshot_dt") == LF.date_lit(last)).select(*spec.names)


def load_blacklist_fact(spark: SparkSession, data_dir: str, through: str = PERIOD_END,
                        root: str | None = None) -> DataFrame:
    """Unseen passports from the daily blacklist files, first version winning."""
    wh = _warehouse(spark, root)
    rows, batches = _new_files(wh, S.FEED_BLACKLIST, BankTables(spark, data_dir).blacklist, through)
    if batches.dates:
        _finish(wh, S.FEED_BLACKLIST, batches, {
            BLACKLIST: append_unseen(stored(wh, BLACKLIST), blacklist_fact_frame(rows), "passport_num"),
            "quarantine_blacklist": blacklist_load_rejects(rows).withColumn("load_dt", F.col("file_dt"))})
    return stored(wh, BLACKLIST)


def load_transactions_fact(spark: SparkSession, data_dir: str, through: str = PERIOD_END,
                           root: str | None = None) -> DataFrame:
    """The transaction fact after loading the daily files through a date."""
    wh, t = _warehouse(spark, root), BankTables(spark, data_dir)
    rows, batches = _new_files(wh, S.FEED_TRANSACTIONS, t.transactions, through)
    if batches.dates:
        checked = materialize(checked_lines_frame(rows, t.cards, t.terminals), "checked-lines")
        new = append_unseen(stored(wh, FACT), first_passing_lines(checked), "trans_id")
        _finish(wh, S.FEED_TRANSACTIONS, batches, {
            FACT: new.withColumns({"file_dt": F.col("load_dt"), "trans_dt": F.to_date("trans_date")}),
            "quarantine_transactions": checked.where(F.size("reasons") > 0).withColumn("load_dt", F.col("file_dt"))})
    return stored(wh, FACT).select(*FACT_COLUMNS)
