"""Cases where rows were once lost or invented: long keys, long chains, short lines, empty dates."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import schemas as S
from ledgerline.operators.components import connected_components
from ledgerline.plans.dimensions import CLIENT_COLUMNS, load_clients_frame


def _client(key: str, changed: str) -> tuple:
    at = dt.datetime.fromisoformat(changed)
    values = {"client_id": key, "last_name": "A", "first_name": "B", "patronymic": "C",
              "date_of_birth": dt.date(1990, 1, 1), "passport_num": "1", "passport_valid_to": None,
              "phone": "2", "create_dt": at, "update_dt": None}
    return tuple(values[c] for c in CLIENT_COLUMNS)


def test_overlong_client_ids_neither_duplicate_nor_keep_a_client(spark):
    schema = spark.createDataFrame([], S.DIM_CLIENTS.struct()).select(*CLIENT_COLUMNS).schema
    source = spark.createDataFrame([_client("C123456789", "2025-06-02"), _client("C123456789X", "2025-06-05"),
                                    _client("K000000001ZZ", "2025-06-03")], schema)
    target = spark.createDataFrame([_client("K000000001", "2025-01-01")], schema)
    load = load_clients_frame(source, target, "2025-06-01 00:00:00")
    assert [r.client_id for r in load.dimension.collect()] == ["C123456789"]
    assert {r.client_id for r in load.rejected.collect()} == {"C123456789X", "K000000001ZZ"}


def test_long_chain_is_one_component(spark):
    links = [(i, v) for i in range(300) for v in (i, i + 1)]
    found = connected_components(spark.createDataFrame(links, "n int, v int"), "n", "v").collect()
    assert len(found) == 300 and {r.component for r in found} == {0}
