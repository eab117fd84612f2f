"""Rejected rows are stored, also when there are none."""

from __future__ import annotations

from ledgerline.plans import checks


def test_quarantine_stores_rejects_and_empty_results(spark, tmp_path):
    rows = spark.sql("SELECT DATE'2025-06-01' AS file_dt, 'a' AS terminal, array('too long') AS reasons")
    stored = checks._write_quarantine(spark, rows, str(tmp_path / "some"), "file_dt")
    assert stored.collect() == rows.collect()
    assert (tmp_path / "some" / "file_dt=2025-06-01").is_dir()
    nothing = checks._write_quarantine(spark, rows.where("false"), None, "file_dt")
    assert nothing.columns == rows.columns and nothing.count() == 0
    assert nothing.schema["file_dt"].dataType == rows.schema["file_dt"].dataType
