"""Plan shape: filters reach the Parquet scan and columns are pruned."""

from __future__ import annotations

from ledgerline.plans import dimensions, transactions
from ledgerline.sources.tables import BankTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_pushes_file_date_filter(spark, sf001):
    t = BankTables(spark, sf001)
    plan = _plan(transactions.transactions_fact_frame(t.transactions, t.cards, t.terminals, "2025-06-10"))
    assert "LessThanOrEqual(file_dt,2025-06-10)" in plan


def test_incremental_extract_pushes_watermark(spark, sf001):
    plan = _plan(dimensions.extract_changed_clients(spark, sf001))
    assert "GreaterThan(update_dt" in plan and "GreaterThan(create_dt" in plan


def test_amount_parse_reads_only_needed_columns(spark, sf001):
    plan = _plan(transactions.parse_amounts(spark, sf001))
    assert "ReadSchema: struct<file_dt:date,trans_id:string,amount:string>" in plan or \
        "struct<file_dt:date,trans_id:string,amount:string>" in plan
