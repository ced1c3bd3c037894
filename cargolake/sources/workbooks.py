"""Spreadsheet workbooks (.xlsx) split into one raw feed per sheet.

Each task unpacks its workbooks and emits one row per spreadsheet row with
the sheet's header beside it, so that sheets may order their columns
differently.  A sheet's header is its first filled row, wherever that stands.  Cells
are read from the workbook XML with the standard library: texts as stored, numbers as
written, cells with a date format as ISO dates, skipped cells as nulls.  The XML is
read row by row, so a long sheet takes no more memory than a short one; only the texts
that a workbook shares between its cells are held together.  Every sheet then becomes a
folder of headed CSV files with the raw headers, as ``csv_feeds`` reads them; workbooks
that cannot be read to their end are set aside whole.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.session import new_work_dir
from cargolake.sources.csv_feeds import CSV_TEXT_OPTIONS

ROWS_SCHEMA = "workbook string, problem string, sheet string, is_header boolean, header array<string>, cells array<string>"

# Sheet texts may hold line breaks.
SHEET_CSV_OPTIONS = CSV_TEXT_OPTIONS | {"header": "true", "multiLine": "true"}

# Spreadsheet rows that a task hands on together.
ROWS_TOGETHER = 5000

# Files with line breaks inside texts are read whole by one task each.
ROWS_PER_FILE = 1_000_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# Day 0 of spreadsheet date serials (the 1900 date system, leap-year quirk included).
SERIAL_EPOCH = dt.datetime(1899, 12, 30)

# Built-in number formats that show a date or a date with its time.
DATE_FORMATS = {14, 15, 16, 17, 22}


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _date_styles(book: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show dates."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ET.fromstring(book.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")) for f in styles.iter(f"{_MAIN}numFmt") if re.search("[yd]", f.get("formatCode").lower())}
    formats = styles.find(f"{_MAIN}cellXfs")
    found = enumerate(formats if formats is not None else [])
    return {str(i) for i, style in found if int(style.get("numFmtId", 0)) in DATE_FORMATS | own}


def _date_text(serial: str) -> str:
    moment = SERIAL_EPOCH + dt.timedelta(seconds=round(float(serial) * 86_400))
    return moment.isoformat() if moment.time() != dt.time() else moment.date().isoformat()


def _elements(book: zipfile.ZipFile, path: str, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of a part of the workbook, each forgotten once the next one is asked for."""
    with book.open(path) as part:
        around: list[ET.Element] = []
        for event, element in ET.iterparse(part, ("start", "end")):
            if event == "start":
                around.append(element)
                continue
            around.pop()
            if element.tag == tag:
                yield element
                if around:
                    around[-1].remove(element)


def _cell(c: ET.Element, shared: list[str], dates: set[str]) -> str | None:
    kind, v = c.get("t"), c.find(f"{_MAIN}v")
    if kind == "inlineStr":
        return _text(c)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "true" if v.text == "1" else "false"
    return _date_text(v.text) if kind in (None, "n") and c.get("s") in dates else v.text


def workbook_rows(content: bytes) -> Iterator[tuple[str, list[str | None] | None]]:
    """(sheet, None) for every sheet of one workbook, followed by (sheet, cells) for each of its rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        dates = _date_styles(book)
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(si) for si in _elements(book, "xl/sharedStrings.xml", f"{_MAIN}si")]
        rels = {
            r.get("Id"): r.get("Target")
            for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship")
        }
        for sheet in ET.fromstring(book.read("xl/workbook.xml")).iter(f"{_MAIN}sheet"):
            yield sheet.get("name"), None
            target = rels[sheet.get(f"{_REL}id")].lstrip("/")
            for row in _elements(book, target if target.startswith("xl/") else f"xl/{target}", f"{_MAIN}row"):
                cells: list[str | None] = []
                for c in row.iter(f"{_MAIN}c"):
                    # A cell without a reference stands right after the one before it.
                    place = _column_index(_CELL_REF.match(c.get("r")).group(1)) if c.get("r") else len(cells)
                    cells += [None] * (place - len(cells))
                    cells.append(_cell(c, shared, dates))
                yield sheet.get("name"), cells


def _data_rows(content: bytes | None) -> Iterator[tuple]:
    """(problem, sheet, is header, header, cells); header rows come too, so that empty tables are known.

    A problem without a sheet concerns the whole workbook, whose rows then don't count.
    """
    header, last = None, None
    try:
        for sheet, cells in workbook_rows(content or b""):
            if cells is None:
                if last is not None and header is None:
                    yield "no filled row", last, None, None, None
                header, last = None, sheet
            elif header is not None:
                yield None, sheet, False, header, cells
            elif any(cells):
                header = [name or "" for name in cells]
                yield None, sheet, True, header, cells
        if last is not None and header is None:
            yield "no filled row", last, None, None, None
    except Exception as error:  # damaged in any way: the workbook is set aside, the others go on
        yield f"{type(error).__name__}: {error}", None, None, None, None


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in ROWS_SCHEMA.split(", ")]
    for batch in batches:
        for name, content in zip(batch["workbook"], batch["content"], strict=True):
            rows = _data_rows(content)
            while part := [*islice(rows, ROWS_TOGETHER)]:
                yield pd.DataFrame([(name, *row) for row in part], columns=columns).astype({"is_header": "boolean"})


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The workbooks under ``path`` (a folder or glob) as (workbook, content)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select(F.col("path").alias("workbook"), "content")


def table_name(sheet: str) -> str:
    """``OrderList`` becomes ``order_list``."""
    return re.sub(r"\W+", "_", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", sheet)).lower()


def workbook_to_raw_zone(workbooks: DataFrame, raw_root: str) -> DataFrame:
    """Split the sheets of ``workbooks`` (workbook, content) into headed CSV folders below ``raw_root``.

    Returns (sheet, table_name, row_count) as read back.  A sheet's feed has
    every header that any workbook gives it; workbooks without that header
    leave the field null.  Workbooks that cannot be read, and sheets without a filled
    row, are listed in ``_unreadable`` below ``raw_root`` with the problem.  Existing
    folders are not replaced: writing to one fails.
    """
    spark = workbooks.sparkSession
    parsed = f"{new_work_dir(spark, 'sheets')}/rows"
    workbooks.select("workbook", "content").mapInPandas(_parse_batches, ROWS_SCHEMA).write.parquet(parsed)
    found = spark.read.schema(ROWS_SCHEMA).parquet(parsed)
    problems = found.where(F.col("problem").isNotNull()).select("workbook", "sheet", "problem")
    problems.write.parquet(f"{raw_root}/_unreadable")
    broken = problems.where(F.col("sheet").isNull()).select("workbook")
    rows = found.where(F.col("problem").isNull()).join(broken, "workbook", "left_anti")

    first_rows = rows.where("is_header").select("sheet", F.explode("header").alias("name"))
    headers: dict[str, list[str]] = {}
    for sheet, name in first_rows.where("name != ''").distinct().orderBy("sheet", "name").collect():
        headers.setdefault(sheet, []).append(name)
    counts = []
    for sheet, names in headers.items():
        path = f"{raw_root}/{table_name(sheet)}"
        fields = [F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1).alias(name) for name in names]
        data = rows.where((F.col("sheet") == sheet) & ~F.col("is_header")).select(*fields)
        data.write.options(**SHEET_CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)
        schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
        back = spark.read.schema(schema).options(**SHEET_CSV_OPTIONS).csv(path)
        counted = back.agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(counted.select(F.lit(sheet).alias("sheet"), F.lit(table_name(sheet)).alias("table_name"), "row_count"))
    empty = spark.createDataFrame([], "sheet string, table_name string, row_count long")
    return reduce(DataFrame.unionByName, counts, empty)
