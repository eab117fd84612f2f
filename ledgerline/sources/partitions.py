"""Partitioned Parquet tables under one root folder."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass
class Warehouse:
    """Partitioned Parquet tables under one root folder."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def part_path(self, table: str, col: str, value: dt.date) -> str:
        return f"{self.path(table)}/{col}={value.isoformat()}"

    def exists(self, table: str, col: str | None = None, value: dt.date | None = None) -> bool:
        """Whether the table, or one of its partitions, has a folder."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.part_path(table, col, value) if col else self.path(table))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def committed(self, table: str, col: str) -> list[dt.date]:
        """Dates of the table's committed partitions, ascending (a file-system listing)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        base = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = base.getFileSystem(conf)
        if not fs.exists(base):
            return []
        out = []
        for st in fs.listStatus(base):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{col}="):
                marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    out.append(dt.date.fromisoformat(name.split("=", 1)[1]))
        return sorted(out)

    def write(self, df: DataFrame, table: str, col: str, value: dt.date,
              partition_by: str | None = None) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(self.part_path(table, col, value))

    def read_at(self, table: str, col: str, value: dt.date) -> DataFrame:
        return self.spark.read.parquet(self.part_path(table, col, value))

    def read_upto(self, table: str, col: str, upto: dt.date, schema_cols: list[str]) -> DataFrame:
        """All committed partitions with ``col <= upto``, with the partition column."""
        parts = [d for d in self.committed(table, col) if d <= upto]
        if not parts:
            return None
        return (self.spark.read.option("basePath", self.path(table))
                .parquet(*[self.part_path(table, col, d) for d in parts])
                .select(*schema_cols, col))

    def latest_before(self, table: str, col: str, d: dt.date) -> dt.date | None:
        earlier = [x for x in self.committed(table, col) if x < d]
        return earlier[-1] if earlier else None


def replace_partitions(rows: DataFrame, path: str, column: str, dates: list[dt.date]) -> None:
    """Replace the partitions of the given dates; all others keep their files.

    ``rows`` holds these dates alone. A date without rows ends up as an empty partition.
    """
    counts = Observation("rows by date")
    counted = rows.observe(counts, *[F.count_if(F.col(column) == F.lit(d)).alias(d.isoformat()) for d in dates])
    (counted.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    nothing = rows.sparkSession.createDataFrame([], rows.schema).drop(column)
    for day in dates:
        if not counts.get[day.isoformat()]:
            nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={day.isoformat()}")
