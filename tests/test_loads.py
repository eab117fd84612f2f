"""Every single-feed load stores its rows, its rejects and its watermark, and goes on from there."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import bag
from ledgerline import schemas as S
from ledgerline.plans import loads
from ledgerline.plans.storage import BLACKLIST, FACT, META, stored, watermarks
from ledgerline.plans.watermarks import advance_watermarks
from ledgerline.sources.partitions import Warehouse
from ledgerline.sources.tables import BankTables


@pytest.mark.parametrize("feed, load, table", [
    (S.FEED_CLIENTS, loads.load_clients_incremental, S.BANK_CLIENTS),
    (S.FEED_ACCOUNTS, loads.load_accounts_incremental, S.BANK_ACCOUNTS),
    (S.FEED_CARDS, loads.load_cards_incremental, S.BANK_CARDS)])
def test_source_table_loads_store_all_their_steps(spark, sf001, tmp_path, feed, load, table):
    result = load(spark, sf001, root=str(tmp_path))
    wh = Warehouse(spark, str(tmp_path))
    assert bag(stored(wh, f"dim_{feed}").drop("snapshot_dt").collect()) == bag(result.collect())
    rejected = stored(wh, "quarantine_dimensions").collect()
    assert rejected
    assert all(r.reasons and r.load_dt == dt.date(2025, 6, 28) for r in rejected)
    newest = BankTables(spark, sf001).table(table).agg(F.max(F.coalesce("update_dt", "create_dt"))).first()[0]
    assert watermarks(wh)[feed] == newest


@pytest.mark.parametrize("feed, load, table, quarantine", [
    (S.FEED_TERMINALS, loads.load_terminals_snapshot, "dim_terminals", "quarantine_dimensions"),
    (S.FEED_BLACKLIST, loads.load_blacklist_fact, BLACKLIST, "quarantine_blacklist"),
    (S.FEED_TRANSACTIONS, loads.load_transactions_fact, FACT, "quarantine_transactions")])
def test_file_loads_skip_what_is_loaded(spark, sf001, tmp_path, feed, load, table, quarantine):
    at_once = bag(load(spark, sf001, root=f"{tmp_path}/once").collect())
    load(spark, sf001, "2025-06-13", f"{tmp_path}/steps")
    assert bag(load(spark, sf001, root=f"{tmp_path}/steps").collect()) == at_once
    assert bag(load(spark, sf001, root=f"{tmp_path}/steps").collect()) == at_once
    once, steps = (Warehouse(spark, f"{tmp_path}/{name}") for name in ("once", "steps"))
    assert watermarks(steps)[feed] == dt.datetime(2025, 6, 28)
    assert steps.committed(META, "load_dt") == [dt.date(2025, 6, 13), dt.date(2025, 6, 28)]
    for name in (table, quarantine):
        assert bag(stored(once, name).collect()) == bag(stored(steps, name).collect())
    assert stored(steps, quarantine).count() > 0


def test_watermarks_are_stored(spark, sf001, tmp_path):
    found = advance_watermarks(spark, sf001, root=str(tmp_path)).collect()
    assert {r.table_name: r.max_update_dt for r in found} == watermarks(Warehouse(spark, str(tmp_path)))
