"""Incremental extraction over JDBC (an in-process Derby database, no server)."""

from __future__ import annotations

import uuid

from helpers import ts
from ledgerline import schemas as S
from ledgerline.sources.incremental import extract_changes, read_jdbc_table

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_extract_pushes_watermark_and_matches(spark):
    # Made-up clients for the test.
    rows = [
        ("C1", "Ivanov", "Ivan", "I", ts("1980-01-01 00:00:00").date(), "0001 000001", None,
         "+7 000 000-00-01", ts("2025-06-01 00:00:00"), None),
        ("C2", "Petrov", "Petr", "P", ts("1981-01-01 00:00:00").date(), "0001 000002", None,
         "+7 000 000-00-02", ts("2020-01-01 00:00:00"), ts("2025-06-10 00:00:00")),
        ("C3", "Sidorov", "Sid", "S", ts("1982-01-01 00:00:00").date(), "0001 000003", None,
         "+7 000 000-00-03", ts("2020-01-01 00:00:00"), ts("2025-06-10 00:00:00.000001")),
        ("C4", "Orlov", "Oleg", "O", ts("1983-01-01 00:00:00").date(), "0001 000004", None,
         "+7 000 000-00-04", ts("2025-06-11 00:00:00"), None),
    ]
    src = spark.createDataFrame(rows, S.DIM_CLIENTS.struct())
    url = f"jdbc:derby:memory:bank{uuid.uuid4().hex[:8]};create=true"
    src.write.jdbc(url, "CLIENTS", mode="overwrite", properties=DRIVER)
    table = read_jdbc_table(spark, url, "CLIENTS", {**DRIVER, "preferTimestampNTZ": "true"})
    got = extract_changes(table, "2025-06-10 00:00:00")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*Or(" in plan
    assert sorted(r["client_id"] for r in got.collect()) == ["C3", "C4"]
    want = extract_changes(src, "2025-06-10 00:00:00")
    assert sorted(got.collect()) == sorted(want.collect())
