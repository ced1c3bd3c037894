"""Uploaded workbooks become one headed CSV feed per sheet."""

from __future__ import annotations

import io
import os
import re
import tracemalloc
import zipfile
from collections import Counter

from cargolake import runs
from cargolake.sources.workbooks import SHEET_CSV_OPTIONS, table_name, workbook_rows, workbook_to_raw_zone

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(rows: str, sheet: str = "OrderList") -> bytes:
    """A one-sheet workbook made up for the test; style 1 shows dates."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets><sheet name="{sheet}" r:id="r1"/></sheets></workbook>')
        book.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        book.writestr("xl/styles.xml", f'<styleSheet {MAIN}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return buffer.getvalue()


def _texts(row: int, *values: str) -> str:
    cells = "".join(
        f'<c r="{letter}{row}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
        for letter, value in zip("ABC", values, strict=False)
    )
    return f'<row r="{row}">{cells}</row>'


def test_values_survive_and_broken_files_are_set_aside(spark, scratch):
    first = _workbook(
        _texts(1, "Order ID", "Note ", "Order Date")
        + _texts(2, "007", ' a, "b"\nc ')
        + '<row r="3"><c r="A3"><v>8</v></c><c r="C3" s="1"><v>45658</v></c></row>'
    )
    swapped = _workbook(_texts(1, "Note ", "Order ID") + _texts(2, "ü", "9"))
    files = [("first", first), ("swapped", swapped), ("cut off", first[:200]), ("empty", None)]
    uploads = spark.createDataFrame(files, "workbook string, content binary")
    counts = workbook_to_raw_zone(uploads, f"{scratch}/raw").collect()
    assert [tuple(row) for row in counts] == [("OrderList", "order_list", 3)]
    orders = spark.read.options(**SHEET_CSV_OPTIONS).csv(f"{scratch}/raw/order_list")
    found = {row["Order ID"]: (row["Note "], row["Order Date"]) for row in orders.collect()}
    assert found == {"007": (' a, "b"\nc ', None), "8": (None, "2025-01-01"), "9": ("ü", None)}
    unreadable = spark.read.parquet(f"{scratch}/raw/_unreadable").collect()
    assert {row.workbook for row in unreadable} == {"cut off", "empty"}
    assert workbook_to_raw_zone(uploads.limit(0), f"{scratch}/none").count() == 0


def test_memory_does_not_grow_with_the_sheet():
    def peak(rows: int) -> int:
        content = _workbook("".join(_texts(i, f"text {i}", "b", "c") for i in range(1, rows)))
        tracemalloc.start()
        count = sum(cells is not None for _, cells in workbook_rows(content))
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert count == rows - 1
        return size

    assert peak(60_000) < peak(6_000) + (4 << 20)


def test_every_row_of_every_sheet_arrives(spark, root):
    folder = os.path.join(root, "sf0.001")
    expected: Counter[str] = Counter()
    for row in spark.read.parquet(f"{folder}/workbooks.parquet").collect():
        if not zipfile.is_zipfile(io.BytesIO(row.content)):
            continue
        book = zipfile.ZipFile(io.BytesIO(row.content))
        targets = {}
        for link in re.findall("<Relationship [^>]+>", book.read("xl/_rels/workbook.xml.rels").decode()):
            targets[re.search(' Id="(.+?)"', link)[1]] = re.search(r"(worksheets/)?\w+\.xml", link)[0]
        for name, link in re.findall(r'<sheet name="(\w+)" sheetId="\d+" r:id="(\w+)"', book.read("xl/workbook.xml").decode()):
            expected[table_name(name)] += book.read(f"xl/{targets[link]}").count(b"<row ") - 1
    assert {r.table_name: r.row_count for r in runs.workbook_to_raw_zone(spark, folder).collect()} == dict(expected)
