"""Dated Excel workbooks (terminal snapshots, passport blacklists).

Spark has no built-in xlsx source, so workbooks are read as binary files and
decoded inside ``mapInPandas``: one task per workbook, many workbooks in
parallel. An xlsx file is a zip of XML parts; only what a header-plus-rows
sheet needs is decoded: the sheet looked up by name, shared and inline
strings, skipped (empty) cells, and date cells stored as serial numbers.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas as S
from ledgerline.session import ship_package
from ledgerline.sources.delimited import file_date_from_name

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_EXCEL_EPOCH = dt.date(1899, 12, 30)
ROWS_AT_ONCE = 10_000
# Built-in number formats that display dates (ids 14 to 22 of the spreadsheet standard).
_BUILTIN_DATE_FORMATS = set(range(14, 23))


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_path(z: zipfile.ZipFile, sheet_name: str) -> str | None:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    for sh in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        if sh.get("name") == sheet_name:
            target = targets[sh.get(f"{{{_NS['r']}}}id")]
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = st.find("m:numFmts", _NS)
    if fmts is not None:
        for f in fmts.findall("m:numFmt", _NS):
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    out = set()
    xfs = st.find("m:cellXfs", _NS)
    for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        code = custom.get(fid, "")
        if fid in _BUILTIN_DATE_FORMATS or (code and re.search(r"[dy]", code.lower())):
            out.add(i)
    return out


def sheet_rows(content: bytes, sheet_name: str) -> Iterator[list[object]]:
    """The rows of a named sheet, one by one, as lists of cell values (str, float, date or None)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    path = _sheet_path(z, sheet_name)
    if path is None:
        raise ValueError(f"workbook has no sheet named {sheet_name!r}")
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    dates = _date_styles(z)
    data = None
    for event, row in ElementTree.iterparse(z.open(path), events=("start", "end")):
        if event == "start":
            data = row if row.tag == f"{{{_NS['m']}}}sheetData" else data
            continue
        if data is None or row.tag != f"{{{_NS['m']}}}row":
            continue
        cells: dict[int, object] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _text(is_) if is_ is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = v.text == "1"
            else:
                num = float(v.text)
                style = int(c.get("s", "0"))
                value = _EXCEL_EPOCH + dt.timedelta(days=int(num)) if style in dates else num
            cells[_col_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i) for i in range(width)]
        data.clear()  # else all rows stay in memory


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    if isinstance(value, float):
        return _EXCEL_EPOCH + dt.timedelta(days=int(value))
    return dt.date.fromisoformat(str(value)[:10])


def read_workbook_sheet(spark: SparkSession, paths: str | list[str], sheet_name: str,
                        schema: T.StructType, by_header: dict[str, str] | None = None,
                        stem: str | None = None) -> DataFrame:
    """Data rows of one named sheet of every workbook, with ``file_dt`` from the file name.

    Columns bind by position to ``schema`` unless ``by_header`` maps header
    names to output columns (any order; other columns dropped). Output types
    come from ``schema`` (string or date).
    """
    ship_package(spark)
    files = spark.read.format("binaryFile")
    if stem is not None:
        files = files.option("pathGlobFilter", f"{stem}_[0-9]*.xlsx")
    files = files.load(paths)
    names = schema.names
    kinds = {f.name: f.dataType for f in schema.fields}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content), sheet_name)
                header = next(rows, None)
                if header is None:
                    continue
                header = [_as_text(h) for h in header]
                if by_header:
                    pos = {out_col: header.index(h) for h, out_col in by_header.items()}
                else:
                    pos = {n: i for i, n in enumerate(names)}
                while part := list(islice(rows, ROWS_AT_ONCE)):
                    out = {"path": [path] * len(part)}
                    for n in names:
                        convert = _as_date if isinstance(kinds[n], T.DateType) else _as_text
                        out[n] = [convert(r[pos[n]] if pos[n] < len(r) else None) for r in part]
                    yield pd.DataFrame(out, columns=["path", *names])

    out_schema = T.StructType([T.StructField("path", T.StringType()), *schema.fields])
    decoded = files.select("path", "content").mapInPandas(decode, out_schema)
    if stem is None:
        return decoded
    named = decoded.withColumn("_name", F.regexp_extract("path", r"([^/]+)$", 1))
    return named.select(file_date_from_name(stem, "xlsx", "_name").alias("file_dt"), *names)


TERMINAL_SHEET_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in S.TERMINAL_SHEET_COLUMNS])
BLACKLIST_SHEET_SCHEMA = T.StructType([T.StructField("passport_num", T.StringType()),
                                       T.StructField("entry_dt", T.DateType())])


def read_terminal_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``terminals_DDMMYYYY.xlsx``: file_dt plus the four cells by position."""
    return read_workbook_sheet(spark, folder, S.TERMINALS_SHEET, TERMINAL_SHEET_SCHEMA,
                               stem=S.TERMINALS_FILE_STEM)


def read_blacklist_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``passport_blacklist_DDMMYYYY.xlsx``, binding the headers passport and date."""
    return read_workbook_sheet(spark, folder, S.BLACKLIST_SHEET, BLACKLIST_SHEET_SCHEMA,
                               by_header={"passport": "passport_num", "date": "entry_dt"},
                               stem=S.BLACKLIST_FILE_STEM)
