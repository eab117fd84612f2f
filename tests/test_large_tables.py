"""Ordinary transaction lines are not moved between tasks, so that large files fit on the disks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline import schemas as S
from ledgerline.plans import checks, fraud, transactions, turnover
from ledgerline.sources.tables import BankTables

N = 400


@pytest.fixture(scope="module")
def tables(spark) -> BankTables:
    """Operations made up for the test: one sent twice, one with an unknown card, all others ordinary."""
    day, at = dt.date(2025, 6, 2), dt.datetime(2025, 6, 2, 10)
    lines = [(day, f"{i:011d}", at + dt.timedelta(seconds=i), "1,50", "c1", "PAYMENT", "SUCCESS", "P1") for i in range(N)]
    lines += [(dt.date(2025, 6, 3), *lines[0][1:]), (day, "x", at, "1,50", "c9", "PAYMENT", "SUCCESS", "P1")]
    schema = ("file_dt date, trans_id string, trans_date timestamp_ntz, amount string, card_num string, "
              "oper_type string, oper_result string, terminal string")
    days = [(d, "P1", "POS", "A", "street") for d in (day, dt.date(2025, 6, 3))]
    return BankTables(spark, None, {
        S.CARD_TRANSACTIONS: spark.createDataFrame(lines, schema),
        S.BANK_CARDS: spark.createDataFrame([("c1 ", "a1")], "card_num string, account string"),
        S.TERMINAL_SNAPSHOTS: spark.createDataFrame(
            days, "file_dt date, terminal_id string, terminal_type string, terminal_city string, terminal_address string")})


def moved_rows(df) -> int:
    """Rows that the exchanges of a finished query wrote."""
    def walk(node) -> int:
        name = node.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            return walk(node.executedPlan())
        if "QueryStage" in name:
            return walk(node.plan())
        below = node.children()
        own = node.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
        return own + sum(walk(below.apply(i)) for i in range(below.size()))

    return walk(df._jdf.queryExecution().executedPlan())


def test_fact_moves_no_ordinary_line(tables):
    fact = transactions.transactions_fact_frame(tables.transactions, tables.cards, tables.terminals)
    assert len(fact.collect()) == N
    assert moved_rows(fact) < N / 4


def test_exceptions_are_judged_without_ordinary_lines(tables):
    """Only the union of both parts reads the lines again for those that are alone."""
    checked = transactions.checked_lines_frame(tables.transactions, tables.cards, tables.terminals)
    for part in ("sole", "not sole"):
        assert "Union" not in checked.where(part)._jdf.queryExecution().optimizedPlan().toString()
    assert checked.where("sole").count() == N
    assert checked.where("not sole").count() == 2


def test_reconciliation_moves_no_ordinary_line(tables):
    found = transactions.reconciliation_frame(tables.transactions, tables.cards, tables.terminals)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, 0, 0, 1), (N + 1, 1, N, 0)]
    assert moved_rows(found) < N / 4


def test_upsert_moves_no_ordinary_line(tables):
    fact = transactions.upsert_fact_frame(tables.transactions)
    assert len(fact.collect()) == N + 1
    assert moved_rows(fact) < N / 4


@pytest.fixture
def no_small_tables(spark):
    """Joins as between large tables, which aren't sent whole to every task unless asked for."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_reference_check_moves_no_ordinary_line(spark, tables, no_small_tables):
    sources = {S.BANK_ACCOUNTS: spark.createDataFrame([("a1", "k1")], "account string, client string"),
               S.BANK_CLIENTS: spark.createDataFrame([("k1",)], "client_id string")}
    found = checks.foreign_keys_frame(BankTables(spark, None, tables.frames | sources))
    assert [tuple(r) for r in found.collect()] == [("transaction_card", dt.date(2025, 6, 2), "x", "c9")]
    assert moved_rows(found) < N / 4


def test_turnover_levels_are_summed_where_a_client_is(spark, no_small_tables):
    """Each client's sums move twice, not once more for every level."""
    at, n = dt.datetime(2025, 6, 2, 10), 200
    fact = spark.createDataFrame([(at.date(), "P1", f"c{i}", at, "PAYMENT", Decimal(2), "SUCCESS") for i in range(n)],
                                 "load_dt date, terminal string, card_num string, trans_date timestamp_ntz, "
                                 "oper_type string, amt decimal(18,2), oper_result string")
    cards = spark.createDataFrame([(f"c{i}", f"a{i}") for i in range(n)], "card_num string, account string")
    accounts = spark.createDataFrame([(f"a{i}", f"k{i // 2}") for i in range(n)], "account string, client string")
    cities = spark.createDataFrame([(at.date(), "P1", "A")], "file_dt date, terminal_id string, terminal_city string")
    found = turnover.turnover_frame(fact, cards, accounts, cities)
    assert sorted((r.level, r.n_operations, r.n_clients) for r in found.collect()) == [
        (level, n, n // 2) for level in range(4)]
    # Lines to their terminal and card, cards to their account and line, then the sums of half as many clients.
    assert moved_rows(found) < 6.5 * n


def test_city_rule_moves_no_names(spark, tables):
    rows = spark.createDataFrame([], "trans_id string, trans_date timestamp_ntz, trans_dt date, load_dt date, terminal string, "
                                 "client_id string, passport_num string, fio string, phone string")
    flagged = fraud.multi_city_all_days(rows, tables.terminals, dt.date(2025, 6, 1), dt.date(2025, 6, 3), False)
    assert flagged.columns == ["trans_id", "trans_date", "report_dt", "owner"]
