"""Workbook ingestion and file inventory."""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter

import pyarrow.parquet as pq
from tableworks.sources.workbook import read_workbooks

SHEET = ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
         'spreadsheetml/2006/main"><sheetData>{rows}</sheetData></worksheet>')


def make_workbook(rows_xml: str, shared: list[str]) -> bytes:
    """A minimal made-up .xlsx with one sheet and a shared-string table."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/relationships"><Relationship Id="rId1" Type="worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", SHEET.format(rows=rows_xml))
        sis = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{sis}</sst>')
    return buf.getvalue()


def test_workbook_cells(spark):
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>addr 1</t></is></c>'
            '<c r="C1"><v>123456</v></c></row>'
            '<row r="2"></row>'
            '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>12.5</v></c></row>'
            '<row r="4"><c r="B4" t="s"><v>0</v></c><c r="C4"><v>99999999999</v></c></row>'
            '<row r="5"><c r="A5" t="inlineStr"><is><t></t></is></c></row>')
    content = make_workbook(rows, ["north", "south"])
    df = spark.createDataFrame([("w1.xlsx", content), ("w2.xlsx", content)], "path string, content binary")
    got = Counter(tuple(r) for r in read_workbooks(df).collect())
    one = [(1, "north", "addr 1", 123456), (3, "south", None, None), (4, None, "north", None)]
    assert got == Counter([("w1.xlsx",) + r for r in one] + [("w2.xlsx",) + r for r in one])
