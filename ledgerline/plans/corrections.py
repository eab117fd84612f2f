"""The transaction load with corrections: operations sent again replace what was loaded.

The fact is partitioned by the operations' own dates. A load reads and rewrites only
the dates that its lines, or the versions they replace, belong to; the files of all
other dates stay untouched, and no replaced version is kept. The watermark is written
last. A load that stopped before it runs again over the same lines and ends the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import functions as LF
from ledgerline import schemas as S
from ledgerline.operators.watermarks import watermarks_frame
from ledgerline.plans.fraud import PERIOD_END
from ledgerline.plans.storage import META
from ledgerline.plans.transactions import (FACT_COLUMNS, LINE_COLUMNS, checked_lines_frame, latest_versions,
                                           passing_lines)
from ledgerline.session import materialize, no_rows, scratch_folder
from ledgerline.sources.partitions import Warehouse, replace_partitions
from ledgerline.sources.tables import BankTables

FACT = "fact_corrected_transactions"
QUARANTINE = f"quarantine/{S.FEED_TRANSACTIONS}"


def _stored_fact(wh: Warehouse) -> DataFrame:
    schema = ("trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(18,2), "
              "oper_result string, terminal string, load_dt date, trans_dt date")
    if not wh.exists(FACT):
        return no_rows(wh.spark, schema)
    return wh.spark.read.schema(schema).parquet(wh.path(FACT))


def load_corrections(inputs: BankTables, wh: Warehouse, through: str | dt.date) -> DataFrame:
    """Load the files after the watermark through a date; return the fact as stored."""
    done = wh.committed(META, "load_dt")
    lines = inputs.transactions.where(F.col("file_dt") <= LF.date_lit(through))
    if done:
        lines = lines.where(F.col("file_dt") > LF.date_lit(done[-1]))
    last = lines.agg(F.max("file_dt")).first()[0]
    if last is not None:
        checked = materialize(checked_lines_frame(lines, inputs.cards, inputs.terminals), "checked-lines")
        wh.write(checked.where(F.size("reasons") > 0).select(*LINE_COLUMNS, "reasons"),
                 QUARANTINE, "load_dt", last)
        new = materialize(latest_versions(passing_lines(checked).withColumnRenamed("file_dt", "load_dt"))
                          .withColumn("trans_dt", F.to_date("trans_date")), "new-versions")
        old = _stored_fact(wh)
        first = not wh.exists(FACT)
        replaced = old.join(new.select("trans_id"), "trans_id", "left_semi").select("trans_dt")
        touched = [r[0] for r in new.select("trans_dt").unionByName(replaced).distinct().collect()]  # one row per date
        kept = old.where(F.col("trans_dt").isin(touched)).join(new.select("trans_id"), "trans_id", "left_anti")
        # Stored first, because the partitions that it reads are about to be replaced.
        rows = new if first else materialize(kept.unionByName(new), "touched-dates")
        replace_partitions(rows, wh.path(FACT), "trans_dt", touched)
        midnight = dt.datetime.combine(last, dt.time())
        wh.write(watermarks_frame(wh.spark, {S.FEED_TRANSACTIONS: midnight}), META, "load_dt", last)
    elif not done:
        raise ValueError(f"no transaction file dated through {through}")
    return _stored_fact(wh).select(*FACT_COLUMNS)


def load_transactions_with_updates(spark: SparkSession, data_dir: str, through: str = PERIOD_END,
                                   root: str | None = None) -> DataFrame:
    """The fact in which every operation holds its latest passing version."""
    wh = Warehouse(spark, root or scratch_folder(spark, "corrected-transactions"))
    return load_corrections(BankTables(spark, data_dir), wh, through)
