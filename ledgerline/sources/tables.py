"""The inputs of one warehouse: source tables, the prior dimension and daily feeds.

``BankTables`` reads each input lazily from a folder of Parquet tables (one
``<name>.parquet`` per table), or wraps DataFrames a caller already has, so
every job can run from files or from frames built in memory.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas as S


@dataclass
class BankTables:
    """Lazily loaded inputs of the warehouse jobs."""

    spark: SparkSession
    data_dir: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.data_dir is None:
                raise KeyError(f"no frame or folder for table {name}")
            self.frames[name] = self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{name}.parquet")
        return self.frames[name]

    @property
    def clients(self) -> DataFrame:
        return self.table(S.BANK_CLIENTS)

    @property
    def accounts(self) -> DataFrame:
        return self.table(S.BANK_ACCOUNTS)

    @property
    def cards(self) -> DataFrame:
        return self.table(S.BANK_CARDS)

    @property
    def warehouse_clients(self) -> DataFrame:
        return self.table(S.WAREHOUSE_CLIENTS)

    @property
    def terminals(self) -> DataFrame:
        """Terminal snapshot rows: file_dt plus the four sheet columns."""
        return self.table(S.TERMINAL_SNAPSHOTS)

    @property
    def blacklist(self) -> DataFrame:
        """Blacklist file rows: file_dt, entry_date, passport."""
        return self.table(S.BLACKLIST_FILES)

    @property
    def transactions(self) -> DataFrame:
        """Transaction file lines: file_dt plus the seven text fields."""
        return self.table(S.CARD_TRANSACTIONS)


def bank_tables(spark: SparkSession, data_dir: str) -> BankTables:
    return BankTables(spark, data_dir)


def bank_tables_from_files(spark: SparkSession, files_dir: str, sources_dir: str) -> BankTables:
    """Inputs read from the daily files themselves plus the source tables.

    ``files_dir`` holds ``transactions_DDMMYYYY.txt``, ``terminals_DDMMYYYY.xlsx``
    and ``passport_blacklist_DDMMYYYY.xlsx``; ``sources_dir`` holds the
    source and prior-dimension tables as Parquet. The frames take the column
    names the loaders expect.
    """
    from pyspark.sql import functions as F

    from ledgerline.sources.delimited import read_transaction_files, typed_transaction_lines
    from ledgerline.sources.workbooks import read_blacklist_workbooks, read_terminal_workbooks

    lines = typed_transaction_lines(read_transaction_files(spark, files_dir))
    terminals = read_terminal_workbooks(spark, files_dir)
    blacklist = read_blacklist_workbooks(spark, files_dir).select(
        "file_dt", F.col("entry_dt").alias("entry_date"), F.col("passport_num").alias("passport"))
    return BankTables(spark, sources_dir, {S.CARD_TRANSACTIONS: lines,
                                           S.TERMINAL_SNAPSHOTS: terminals,
                                           S.BLACKLIST_FILES: blacklist})
