"""Edge cases on rows built here; every name, number and city is made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import os
import random
import tempfile
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import ts
from ledgerline import schemas as S
from ledgerline.functions import parse_amount
from ledgerline.operators.components import connected_components
from ledgerline.operators.merge import EmptySourceError, refuse_empty
from ledgerline.operators.proximity import flag_other_city_nearby, near_other_city
from ledgerline.plans import dimensions, fraud
from ledgerline.sources.tables import BankTables
from ledgerline.sources.workbooks import BLACKLIST_SHEET_SCHEMA, read_workbook_sheet

D = dt.date(2025, 6, 15)


def bank(spark, lines, snapshot_days=(D, D + dt.timedelta(days=1)), cities=None):
    """Two clients (one with two cards), one terminal per city, lines as given."""
    cities = cities or ["A", "B"]
    clients = spark.createDataFrame(
        [("C1", "Ivanov", "Ivan", "Ivanovich", dt.date(1980, 1, 1), "0001 000001", None,
          "+7 000 000-00-01", ts("2020-01-01 00:00:00"), None),
         ("C2", "Petrov", "Petr", "Petrovich", dt.date(1981, 1, 1), "0001 000002", None,
          "+7 000 000-00-02", ts("2020-01-01 00:00:00"), None)],
        S.DIM_CLIENTS.struct())
    accounts = spark.createDataFrame(
        [("40800000000000000001", dt.date(2030, 1, 1), "C1", ts("2020-01-01 00:00:00"), None),
         ("40800000000000000002", dt.date(2030, 1, 1), "C2", ts("2020-01-01 00:00:00"), None)],
        "account string, valid_to date, client string, create_dt timestamp_ntz, "
        "update_dt timestamp_ntz")
    cards = spark.createDataFrame(
        [("1111 0000 0000 0001 ", "40800000000000000001", ts("2020-01-01 00:00:00"), None),
         ("1111 0000 0000 0003 ", "40800000000000000001", ts("2020-01-01 00:00:00"), None),
         ("1111 0000 0000 0002 ", "40800000000000000002", ts("2020-01-01 00:00:00"), None)],
        "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz")
    snaps = spark.createDataFrame(
        [(day, f"T0000{c}", "POS", c, "street 1") for day in snapshot_days for c in cities],
        "file_dt date, terminal_id string, terminal_type string, terminal_city string, "
        "terminal_address string")
    rows = []
    for i, (when, city, card) in enumerate(lines):
        t = ts(when)
        rows.append((t.date(), f"{i:011d}", t, "10,00", card, "PAYMENT", "SUCCESS", f"T0000{city}"))
    tx = spark.createDataFrame(
        rows, "file_dt date, trans_id string, trans_date timestamp_ntz, amount string, "
              "card_num string, oper_type string, oper_result string, terminal string")
    blacklist = spark.createDataFrame([], "file_dt date, entry_date date, passport string")
    return BankTables(spark, None, {S.BANK_CLIENTS: clients, S.BANK_ACCOUNTS: accounts,
                                    S.BANK_CARDS: cards, S.TERMINAL_SNAPSHOTS: snaps,
                                    S.CARD_TRANSACTIONS: tx,
                                    S.BLACKLIST_FILES: blacklist})


CARD1, CARD1B, CARD2 = "1111 0000 0000 0001", "1111 0000 0000 0003", "1111 0000 0000 0002"

CITY_CASES = [
    ("pair", [("2025-06-15 10:00:00", "A"), ("2025-06-15 10:30:00", "B")], {0, 1}),
    ("exactly one hour", [("2025-06-15 10:00:00", "A"), ("2025-06-15 11:00:00", "B")], {0, 1}),
    ("one microsecond over", [("2025-06-15 10:00:00", "A"),
                              ("2025-06-15 11:00:00.000001", "B")], set()),
    ("equal times", [("2025-06-15 10:00:00", "A"), ("2025-06-15 10:00:00", "B")], {0, 1}),
    ("one city", [("2025-06-15 10:00:00", "A"), ("2025-06-15 10:10:00", "A")], set()),
    ("every frame member", [("2025-06-15 10:00:00", "A"), ("2025-06-15 10:20:00", "A"),
                            ("2025-06-15 10:40:00", "B")], {0, 1, 2}),
    ("no chaining", [("2025-06-15 09:10:00", "A"), ("2025-06-15 10:00:00", "A"),
                     ("2025-06-15 10:50:00", "B")], {1, 2}),
    ("midnight", [("2025-06-15 23:40:00", "A"), ("2025-06-16 00:10:00", "B")], {1}),
]


@pytest.mark.parametrize("name,events,expected", CITY_CASES, ids=[c[0] for c in CITY_CASES])
def test_city_rule_cases(spark, name, events, expected):
    t = bank(spark, [(w, c, CARD1) for w, c in events])
    out = fraud.all_days_report_frame(t, "2025-06-15", "2025-06-16")
    got = {r["event_dt"] for r in out.where(F.col("event_type") == S.LABEL_MULTI_CITY).collect()}
    assert got == {ts(events[i][0]) for i in expected}


def test_city_rule_cards_and_clients(spark):
    same_client = bank(spark, [("2025-06-15 10:00:00", "A", CARD1),
                               ("2025-06-15 10:20:00", "B", CARD1B)])
    two_clients = bank(spark, [("2025-06-15 10:00:00", "A", CARD1),
                               ("2025-06-15 10:20:00", "B", CARD2)])
    assert fraud.multi_city_rule_frame(same_client, "2025-06-15").count() == 2
    assert fraud.multi_city_rule_frame(two_clients, "2025-06-15").count() == 0


def test_bucketed_flag_equals_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 6, 15)
    rows = []
    for i in range(600):
        g = rnd.randrange(4)
        # Times snap to a coarse grid so ties and exact-hour gaps are common.
        t = base + dt.timedelta(minutes=rnd.randrange(0, 6 * 60, 5),
                                microseconds=rnd.choice([0, 0, 0, 1]))
        rows.append((i, g, t, rnd.choice("ABC"), rnd.random() < 0.7))
    df = spark.createDataFrame(rows, "id int, g int, t timestamp_ntz, city string, cand boolean")
    out = {r["id"]: r["other_city_nearby"]
           for r in flag_other_city_nearby(df, ["g"], "t", "city", "cand").collect()}
    hour = dt.timedelta(hours=1)
    want = {}
    for i, g, t, c, cand in rows:
        if cand:
            want[i] = any(g2 == g and c2 != c and abs(t2 - t) <= hour
                          for _, g2, t2, c2, _ in rows)
    assert out == want


def test_city_rule_among_sparse_operations_equals_brute_force(spark):
    """Most rows here have no neighbour within the hour, and some have no group."""
    rnd = random.Random(5)
    base = dt.datetime(2025, 6, 15)
    rows = [(i, rnd.choice([None, *range(30)]), base + dt.timedelta(minutes=rnd.randrange(0, 24 * 60, 30)),
             rnd.choice("AB"), rnd.random() < 0.7) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g int, t timestamp_ntz, city string, cand boolean")
    found = near_other_city(df, ["g"], "t", "city", "cand")
    assert found.columns == df.columns
    hour = dt.timedelta(hours=1)
    assert sorted(r["id"] for r in found.collect()) == [
        i for i, g, t, c, cand in rows if cand and g is not None
        and any(g2 == g and c2 != c and abs(t2 - t) <= hour for _, g2, t2, c2, _ in rows)]


def test_parse_amount(spark):
    cases = [("1046,40", Decimal("1046.40")), ("1046.40", Decimal("1046.40")),
             ("1 046,40", None), ("1.046,40", None), ("н/д", None), ("1,005", Decimal("1.01")),
             ("-2,555", Decimal("-2.56")), (None, None), ("", None), ("12,", None)]
    df = spark.createDataFrame([(a,) for a, _ in cases], "amount string")
    got = [r[0] for r in df.select(parse_amount("amount")).collect()]
    assert got == [b for _, b in cases]


def test_scd1_merge_twice_equals_once(spark, sf001):
    t = BankTables(spark, sf001)
    once = dimensions.scd1_merge_clients_frame(t.clients, t.warehouse_clients)
    twice = dimensions.scd1_merge_clients_frame(t.clients, once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_empty_source_refused(spark):
    with pytest.raises(EmptySourceError):
        refuse_empty(spark.createDataFrame([], S.DIM_CLIENTS.struct()), "clients")


def test_terminal_history_equals_daily_merges(spark):
    d1, d2, d3, d4 = (dt.date(2025, 6, i) for i in (1, 2, 3, 4))
    rows = [
        (d1, "T1", "POS", "A", "x"), (d1, "T2", "ATM", "B", "y"), (d1, "T3", "POS", "C", "z"),
        (d2, "T1", "POS", "A", "x"), (d2, "T2", "ATM", "B2", "y"),
        (d2, "T3", "POS", None, "z"),
        (d3, "T1", "POS", "A", "x"), (d3, "T1", "POS", "A", "x"), (d3, "T3", "POS", "C", "z"),
        (d3, "T4", "POS", "D", "w"), (d3, "T4", "ATM", "D", "w"),
        (d4, "T2", "ATM", "B3", "y"), (d4, "T3", "POS", "C", "zz"), (d4, "T4", "POS", "D", "w"),
    ]
    snaps = spark.createDataFrame(rows, "file_dt date, terminal_id string, terminal_type string, "
                                        "terminal_city string, terminal_address string")
    hist = dimensions.terminal_history_frame(snaps)
    dim = spark.createDataFrame([], S.DIM_TERMINALS.struct())
    for d in (d1, d2, d3, d4):
        dim = spark.createDataFrame(dimensions.merge_terminal_snapshot(dim, snaps, d).collect(),
                                    S.DIM_TERMINALS.struct())
        one_pass = hist.where(F.col("file_dt") == F.lit(d)).drop("file_dt")
        assert sorted(one_pass.collect()) == sorted(dim.collect()), d


def _minimal_xlsx(rows) -> bytes:
    """A workbook with shared strings, inline strings, a date style and empty cells."""
    shared = ["passport", "date", "0001 000001 "]
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(cell for cell in row if cell)
        body.append(f'<row r="{i}">{cells.replace("{r}", str(i))}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="blacklist" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   f'relationships"><Relationship Id="rId1" Type="{rel}/worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{sst}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{ns}"><cellXfs><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{ns}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_binds_headers_by_name(spark):
    rows = [
        ['<c r="A{r}" t="s"><v>1</v></c>', '<c r="B{r}" t="s"><v>0</v></c>'],
        ['<c r="A{r}" s="1"><v>45823</v></c>', '<c r="B{r}" t="s"><v>2</v></c>'],
        ['<c r="B{r}" t="inlineStr"><is><t>0002000002</t></is></c>'],
    ]
    folder = tempfile.mkdtemp(prefix="ledgerline-test-")
    with open(os.path.join(folder, "passport_blacklist_15062025.xlsx"), "wb") as f:
        f.write(_minimal_xlsx(rows))
    got = read_workbook_sheet(spark, folder, "blacklist", BLACKLIST_SHEET_SCHEMA,
                              by_header={"passport": "passport_num", "date": "entry_dt"},
                              stem="passport_blacklist").collect()
    assert sorted(got, key=str) == sorted([
        (D, "0001 000001 ", dt.date(2025, 6, 15)), (D, "0002000002", None)], key=str)


def test_report_partition_replaced_and_cleared(spark):
    root = tempfile.mkdtemp(prefix="ledgerline-test-")
    cols = "event_dt timestamp_ntz, passport string, fio string, phone string, " \
           "event_type string, report_dt date"
    row = (ts("2025-06-15 10:00:00"), "p", "f", "t", "e", D)
    other = (ts("2025-06-14 10:00:00"), "p", "f", "t", "e", D - dt.timedelta(days=1))
    fraud.write_report_partition(spark.createDataFrame([other], cols), root, other[-1])
    fraud.write_report_partition(spark.createDataFrame([row, row], cols), root, D)
    fraud.write_report_partition(spark.createDataFrame([row, row], cols), root, D)
    assert fraud.read_report(spark, root).where(F.col("report_dt") == D).count() == 2
    fraud.write_report_partition(spark.createDataFrame([], cols), root, D)
    assert fraud.read_report(spark, root).where(F.col("report_dt") == D).count() == 0
    assert fraud.read_report(spark, root).count() == 1


def test_connected_components_small_graph(spark):
    edges = spark.createDataFrame(
        [("c1", "p:1"), ("c2", "p:1"), ("c2", "t:9"), ("c3", "t:9"), ("c4", "p:7"),
         ("c5", "t:5"), ("c6", "t:5")], "client string, value string")
    got = dict(connected_components(edges, "client", "value").collect())
    assert got == {"c1": "c1", "c2": "c1", "c3": "c1", "c4": "c4", "c5": "c5", "c6": "c5"}
