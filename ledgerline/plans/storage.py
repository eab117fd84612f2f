"""The stored tables of a warehouse: their columns and partitions, and what counts as complete.

Every load writes its rows first and the watermarks last. Only dates up to the last
stored watermarks are read, so a run that stopped leaves nothing behind that counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import functions as LF
from ledgerline import schemas as S
from ledgerline.operators.histories import Batches
from ledgerline.session import no_rows
from ledgerline.sources.partitions import Warehouse

DIMENSIONS = {S.FEED_CLIENTS: S.DIM_CLIENTS, S.FEED_ACCOUNTS: S.DIM_ACCOUNTS, S.FEED_CARDS: S.DIM_CARDS,
              S.FEED_TERMINALS: S.DIM_TERMINALS}
FACT = "fact_transactions"
BLACKLIST = "fact_passport_blacklist"
WAITING = "waiting_transactions"
USED = "used_keys"
META = "meta_watermarks"


def ddl(spec: S.TableSpec) -> str:
    return ", ".join(f"{name} {kind.simpleString()}" for name, kind in spec.columns)


REJECTED_LINE = ("file_dt date, trans_id string, trans_date timestamp_ntz, amount string, card_num string, "
         "oper_type string, oper_result string, terminal string, reasons array<string>")
# Each table's columns, partition columns last.
TABLES = {
    **{spec.name: f"{ddl(spec)}, snapshot_dt date" for spec in DIMENSIONS.values()},
    FACT: "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(18,2), "
          "oper_result string, terminal string, file_dt date, load_dt date, trans_dt date",
    BLACKLIST: "passport_num string, entry_dt date, load_dt date",
    "quarantine_dimensions": "table_name string, key_value string, reasons array<string>, load_dt date",
    "quarantine_blacklist": "file_dt date, entry_date date, passport string, reasons array<string>, load_dt date",
    "quarantine_transactions": f"{REJECTED_LINE}, load_dt date",
    "refused_deletes": "table_name string, key_value string, load_dt date",
    WAITING: f"{REJECTED_LINE}, load_dt date",
    USED: "table_name string, key_value string, load_dt date",
    META: "run_dt date, table_name string, max_update_dt timestamp_ntz, load_dt date",
}
SECOND_PARTITION = {FACT: "trans_dt"}


def partition_column(table: str) -> str:
    return "snapshot_dt" if table.startswith("dim_") else "load_dt"


def stored(wh: Warehouse, table: str) -> DataFrame:
    """A table's rows of all complete runs; empty before the first."""
    done = wh.committed(META, "load_dt")
    if not done or not wh.exists(table):
        return no_rows(wh.spark, TABLES[table])
    return (wh.spark.read.schema(TABLES[table]).parquet(wh.path(table))
            .where(F.col(partition_column(table)) <= LF.date_lit(done[-1])))


def watermarks(wh: Warehouse) -> dict[str, dt.datetime]:
    """Every feed's watermark after the last complete run."""
    marks = {feed: dt.datetime.fromisoformat(S.INITIAL_WATERMARK) for feed in S.ALL_FEEDS}
    done = wh.committed(META, "load_dt")
    if done:
        last = stored(wh, META).where(F.col("run_dt") == LF.date_lit(done[-1]))
        marks |= {r["table_name"]: r["max_update_dt"] for r in last.collect()}  # one row per feed
    return marks


def clear_unfinished(wh: Warehouse, dates: tuple[dt.date, ...]) -> None:
    """Empty what a stopped run left in the partitions of these dates."""
    for table in TABLES:
        column = partition_column(table)
        for date in dates:
            if wh.exists(table, column, date):
                empty = wh.spark.createDataFrame([], TABLES[table]).drop(column)
                wh.write(empty, table, column, date, SECOND_PARTITION.get(table))


def write_rows(wh: Warehouse, table: str, rows: DataFrame) -> None:
    column = partition_column(table)
    partitions = [column, *([SECOND_PARTITION[table]] if table in SECOND_PARTITION else [])]
    names = [f.name for f in wh.spark.createDataFrame([], TABLES[table]).schema]
    (rows.select(*names).hint("rebalance", *partitions).write.mode("append")
     .partitionBy(*partitions).parquet(wh.path(table)))


def daily_states(versions: DataFrame, column: str, batches: Batches) -> DataFrame:
    """The rows in force after each batch, with the batch's date as ``column``.

    The stored ``versions`` are read once per date. So the many rows of all dates are
    neither moved between tasks nor sorted by date in one of them.
    """
    return reduce(DataFrame.unionByName, [
        versions.where((F.col("born") <= number) & (F.col("gone") > number)).withColumn(column, LF.date_lit(date))
        for number, date in enumerate(batches.dates, 1)])


def write_states(wh: Warehouse, table: str, versions: DataFrame, batches: Batches) -> None:
    """Write a dimension as it stands after each batch to the partition of its date."""
    column = partition_column(table)
    names = [f.name for f in wh.spark.createDataFrame([], TABLES[table]).schema]
    (daily_states(versions, column, batches).select(*names).write.mode("append")
     .partitionBy(column).parquet(wh.path(table)))


def write_watermarks(wh: Warehouse, marks: list[tuple[dt.date, str, dt.datetime]]) -> None:
    """Store watermarks by run date and feed under the last of the dates, which completes a load."""
    rows = wh.spark.createDataFrame(marks, "run_dt date, table_name string, max_update_dt timestamp_ntz")
    wh.write(rows.coalesce(1), META, "load_dt", max(date for date, _, _ in marks))
