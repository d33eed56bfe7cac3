"""Typed workbook imports and very wide points, on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from tableworks.sources.workbook import import_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(path, rows):
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="a" r:id="x"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="x" Target="/xl/worksheets/one.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {MAIN}><si><t>name</t></si><si><r><t>two </t></r><r><t>runs</t></r></si></sst>",
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="200" formatCode="0.0&quot;days&quot;"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="200"/></cellXfs></styleSheet>',
        "xl/worksheets/one.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>"}
    with zipfile.ZipFile(path, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)


@pytest.fixture()
def folder(scratch):
    rows = ('<row r="3"><c r="C3" t="str"><v>day</v></c><c r="A3" t="s"><v>0</v></c><c r="B3" t="inlineStr"><is><t>n</t></is></c></row>'
            '<row/><row><c t="s"><v>1</v></c><c><v>7</v></c><c s="1"><v>43602.5</v></c></row>'
            '<row><c r="B6"><v>1.5</v></c><c r="C6" s="2"><v>43602</v></c></row>'
            '<row><c r="B7" t="str"><v>7</v></c><c r="C7" t="str"><v>2019/05/17 08</v></c></row>'
            '<row><c r="A8" t="str"><v>last</v></c><c r="B8"><v>99999999999</v></c><c r="C8" t="str"><v>soon</v></c></row>')
    workbook(os.path.join(scratch, "a.xlsx"), rows)
    with open(os.path.join(scratch, "b.xlsx"), "wb") as f:
        f.write(b"PK not a workbook")
    open(os.path.join(scratch, "c.xlsx"), "wb").close()
    return scratch


def test_import_by_name_and_by_position(spark, folder):
    rows, rejects = import_workbooks(spark, folder, "day timestamp_ntz, name string, n int, more double", timestamp_format="yyyy/MM/dd HH")
    assert {tuple(r) for r in rows.collect()} == {
        (dt.datetime(2019, 5, 17, 12), "two runs", 7, None), (None, None, None, None),
        (dt.datetime(2019, 5, 17, 8), None, None, None), (None, "last", None, None)}
    assert sorted(os.path.basename(r.path) for r in rejects.collect()) == ["b.xlsx", "c.xlsx"]
    rows, _ = import_workbooks(spark, folder, "a string, b double", header=False)
    assert {tuple(r) for r in rows.collect()} == {("name", None), ("two runs", 7.0), (None, 1.5), (None, None), ("last", 99999999999.0)}
