"""Spreadsheet (.xlsx) ingestion: many workbooks read in parallel, one per row.

Workbooks arrive as rows of (path, content) - from Spark's ``binaryFile`` source
or a table of stored files - so Spark spreads the files over tasks.  Each task
opens its workbooks with ``zipfile`` and reads the first sheet's cells with
``xml.etree``; one workbook is the unit of work and cannot be split further.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import checkpointed
from tableworks.sources.files import list_folder

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

ROW_SCHEMA = "path string, row_no int, name string, detail string, code int"


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _code(raw: str | None, kind: str | None) -> int | None:
    if raw is None or kind in ("s", "inlineStr", "str", "b", "e"):
        return None
    try:
        value = float(raw)
    except ValueError:
        return None
    if not value.is_integer() or not INT_MIN <= value <= INT_MAX:
        return None
    return int(value)


def workbook_rows(path: str, content: bytes) -> list[tuple]:
    """(path, row_no, name, detail, code) for each sheet row with a non-empty A-C cell."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    sheet = ET.fromstring(z.read(_first_sheet(z)))
    out = []
    for row in sheet.iterfind("m:sheetData/m:row", NS):
        row_no = int(row.get("r"))
        values: dict[str, object] = {}
        for c in row.findall("m:c", NS):
            m = CELL_REF.match(c.get("r", ""))
            if not m or m.group(1) not in ("A", "B", "C"):
                continue
            kind = c.get("t")
            v = c.find("m:v", NS)
            if kind == "inlineStr":
                is_el = c.find("m:is", NS)
                text = _text(is_el) if is_el is not None else None
            elif kind == "s":
                text = shared[int(v.text)] if v is not None and v.text is not None else None
            else:
                text = v.text if v is not None else None
            if text is None or text == "":
                continue
            values[m.group(1)] = _code(text, kind) if m.group(1) == "C" else text
        if not values:
            continue
        out.append((path, row_no, values.get("A"), values.get("B"), values.get("C")))
    return out


def _read_batches(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows.extend(workbook_rows(path, bytes(content)))
        yield pd.DataFrame(rows, columns=["path", "row_no", "name", "detail", "code"]).astype(
            {"row_no": "int32", "code": "Int32"})


def read_workbooks(files: DataFrame) -> DataFrame:
    """Rows of the first sheet of every workbook in ``files`` (path, content).

    Files are spread round-robin so each task parses a share of the workbooks.
    """
    n = max(files.rdd.getNumPartitions(), files.sparkSession.sparkContext.defaultParallelism)
    return files.select("path", "content").repartition(n).mapInPandas(_read_batches, ROW_SCHEMA)


# Number formats of the file format that show dates or times.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_LITERALS = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
CELL = "struct<kind:string,value:string>"


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """The numbers of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    dates = set(DATE_FORMATS)
    for f in styles.iterfind("m:numFmts/m:numFmt", NS):
        if re.search("[dmyhs]", _LITERALS.sub("", f.get("formatCode", "")), re.I):
            dates.add(int(f.get("numFmtId")))
    return {k for k, x in enumerate(styles.iterfind("m:cellXfs/m:xf", NS)) if int(x.get("numFmtId", 0)) in dates}


def _column(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - 64
    return number - 1


def sheet_rows(content: bytes) -> Iterator[dict[int, tuple[str, str]]]:
    """The rows of the first sheet, read one at a time: the filled cells by column number from 0.

    A cell is its kind (``text``, ``number``, ``date`` for a number shown as a date, or ``other``) and value.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS)]
    dates = _date_styles(z)
    with z.open(_first_sheet(z)) as sheet:
        for _, row in ET.iterparse(sheet):
            if row.tag != f"{{{NS['m']}}}row":
                continue
            cells, at = {}, -1
            for c in row.iterfind("m:c", NS):
                place = CELL_REF.match(c.get("r", ""))
                at = _column(place.group(1)) if place else at + 1
                kind, value = c.get("t", "n"), c.findtext("m:v", None, NS)
                if kind == "inlineStr":
                    kind, value = "text", _text(c)
                elif kind == "s":
                    kind, value = "text", shared[int(value)] if value else None
                elif kind in ("str", "n"):
                    kind = "text" if kind == "str" else "date" if int(c.get("s", 0)) in dates else "number"
                else:
                    kind = "other"
                if value:
                    cells[at] = kind, value
            row.clear()
            if cells:
                yield cells


def _typed(cell: Column, kind: str, timestamp_format: str) -> Column:
    """The value of a cell as a column type, NULL if it does not fit."""
    number = F.when(cell["kind"].isin("number", "date"), cell["value"].try_cast("double"))
    if kind == "string":
        return cell["value"]
    if kind.startswith(("timestamp", "date")):
        # Sheets count days from this date.
        seconds = F.round(F.when(cell["kind"] == "date", number) * 86400).cast("long")
        start = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
        text = F.try_to_timestamp(F.when(cell["kind"] == "text", cell["value"]), F.lit(timestamp_format)).cast("timestamp_ntz")
        return F.coalesce(start + F.make_dt_interval(secs=seconds), text).cast(kind)
    whole = kind in ("tinyint", "smallint", "int", "bigint")
    return F.when(number == F.floor(number), number).try_cast(kind) if whole else number.try_cast(kind)


def import_workbooks(spark: SparkSession, folder: str, schema: str, header: bool = True,
                     timestamp_format: str = "MM-dd-yyyy HH:mm:ss") -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of the first sheets of all workbooks in a folder.

    ``schema`` names the columns with their types, as in ``"id string, amount int"``.  With a header
    they are found by name in the first filled row, otherwise by position.  A missing cell, or
    one that does not fit its type, is NULL; ``timestamp_format`` reads times kept as text.  A
    damaged file gives no rows; ``rejects`` has its ``path`` and the ``reason``.
    """
    fields = spark.createDataFrame([], schema).dtypes
    names = [name for name, _ in fields]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.struct([("kind", pa.string()), ("value", pa.string())])
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, reason = [], None
                try:
                    sheet = sheet_rows(content.as_py())
                    places = dict(enumerate(names))
                    if header:
                        places = {at: value for at, (_, value) in next(sheet, {}).items()}
                    at = {name: place for place, name in places.items()}
                    rows = [[cells.get(at.get(name)) for name in names] for cells in sheet]
                except (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, IndexError, ValueError, AttributeError, EOFError) as exc:
                    rows, reason = [], f"{type(exc).__name__}: {exc}"
                found = [[c and {"kind": c[0], "value": c[1]} for c in row] for row in rows] + [None] * (reason is not None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(found), pa.string()), pa.array([reason] * len(found), pa.string()),
                     pa.array(found, pa.list_(cell))], ["path", "reason", "cells"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    parsed = checkpointed(files.repartition(spark.sparkContext.defaultParallelism)
                          .mapInArrow(read, f"path string, reason string, cells array<{CELL}>"))
    rows = parsed.where("reason IS NULL").select(
        *[_typed(F.get("cells", k), kind, timestamp_format).alias(name) for k, (name, kind) in enumerate(fields)])
    # Spark does not hand out empty files, so they are found by name.
    empty = (list_folder(spark, folder).where("length = 0 AND path LIKE '%.xlsx' AND instr(path, '/') = 0")
             .select(F.concat(F.lit(f"{folder}/"), "path").alias("path"), F.lit("empty file").alias("reason")))
    return rows, parsed.where("reason IS NOT NULL").select("path", "reason").unionByName(empty)
