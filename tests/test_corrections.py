"""The load with corrections goes on from its watermark and touches only the dates it changes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import bag
from ledgerline import schemas as S
from ledgerline.plans.corrections import FACT, QUARANTINE, load_corrections, load_transactions_with_updates
from ledgerline.plans.storage import META
from ledgerline.sources.partitions import Warehouse
from ledgerline.sources.tables import BankTables


def test_two_loads_equal_one(spark, data_root, tmp_path):
    tables, root = f"{data_root}/sf0.001", f"{tmp_path}/steps"
    load_transactions_with_updates(spark, tables, "2025-06-10", root)
    in_steps = bag(load_transactions_with_updates(spark, tables, root=root).collect())
    again = bag(load_transactions_with_updates(spark, tables, root=root).collect())
    at_once = bag(load_transactions_with_updates(spark, tables, root=f"{tmp_path}/once").collect())
    assert in_steps == again == at_once
    wh = Warehouse(spark, root)
    for table in (QUARANTINE, META):
        assert [d.isoformat() for d in wh.committed(table, "load_dt")] == ["2025-06-10", "2025-06-28"]


def files(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_a_small_correction_leaves_other_dates_alone(spark, data_root, tmp_path):
    inputs, wh = BankTables(spark, f"{data_root}/sf0.001"), Warehouse(spark, f"{tmp_path}/fact")
    before = load_corrections(inputs, wh, "2025-06-20").collect()
    stored = files(wh.path(FACT))
    one = next(r for r in before if r.trans_date.day == 5)
    # The operation comes again, moved to the next date.
    line = inputs.transactions.where((F.col("trans_id") == one.trans_id) & (F.col("file_dt") == F.lit(one.load_dt))).limit(1)
    moved = line.withColumns({"file_dt": F.lit("2025-06-21").cast("date"), "trans_date": F.col("trans_date") + F.expr("INTERVAL 1 DAY")})
    terminals = inputs.terminals.where("file_dt = '2025-06-21'").unionByName(
        inputs.terminals.where(F.col("terminal_id") == one.terminal).limit(1).withColumn("file_dt", F.lit("2025-06-21").cast("date"))).distinct()
    again = BankTables(spark, None, {S.CARD_TRANSACTIONS: moved, S.BANK_CARDS: inputs.cards, S.TERMINAL_SNAPSHOTS: terminals})
    after = {r.trans_id: r for r in load_corrections(again, wh, "2025-06-21").collect()}
    assert len(after) == len(before)
    assert after[one.trans_id].trans_date.day == 6
    changed = {path for path, at in stored.items() if files(wh.path(FACT)).get(path) != at}
    assert changed
    assert {path.split("trans_dt=")[1][:10] for path in changed} == {"2025-06-05", "2025-06-06"}
