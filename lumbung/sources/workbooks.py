"""Spreadsheet workbooks (.xlsx) read in parallel, one task per file.

Files are loaded with Spark's ``binaryFile`` source and decoded on the
executors by ``mapInPandas``: an .xlsx file is a zip archive of XML parts, so
the standard library's ``zipfile`` and ``xml.etree`` suffice.  Only the first
sheet is read; its first row is the header.  Shared strings, inline strings
and plain values are supported; a missing cell is NULL, and text is returned
exactly as stored (surrounding spaces and tabs kept).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text runs of a string item (<si> or <is>), spaces preserved."""
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) for each row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(archive.read(_first_sheet_path(archive)))
    for position, row in enumerate(sheet.iterfind("m:sheetData/m:row", _NS), start=1):
        number = int(row.get("r", position))
        cells = {}
        for column, cell in enumerate(row.findall("m:c", _NS)):
            ref = _CELL_REF.match(cell.get("r", ""))
            index = _column_index(ref.group(1)) if ref else column
            kind = cell.get("t")
            if kind == "inlineStr":
                node = cell.find("m:is", _NS)
                value = _text_of(node) if node is not None else None
            else:
                v = cell.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            if value is not None:
                cells[index] = value
        yield number, cells


def read_workbooks(spark: SparkSession, path: str, columns: Mapping[str, str], glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under ``path``.

    ``columns`` maps header text to output column names; the result has
    nama_file (file name), no_baris (sheet row number) and those columns.
    """
    names = list(columns.values())
    schema = T.StructType(
        [T.StructField("nama_file", T.StringType()), T.StructField("no_baris", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in names]
    )
    headers = dict(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for file_path, content in zip(batch["path"], batch["content"]):
                position = {}
                for number, cells in sheet_rows(bytes(content)):
                    if not position:
                        position = {headers[text]: idx for idx, text in cells.items() if text in headers}
                        continue
                    out.append(
                        [posixpath.basename(file_path), number] + [cells.get(position.get(n, -1)) for n in names]
                    )
            yield pd.DataFrame(out, columns=schema.fieldNames())

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(decode, schema)


# Header texts of the school accreditation workbook and the columns they fill.
SCHOOL_WORKBOOK_COLUMNS = {"Nama Sekolah": "nama_sekolah", "Akreditasi": "akreditasi"}


def read_school_workbooks(spark: SparkSession, path: str) -> DataFrame:
    return read_workbooks(spark, path, SCHOOL_WORKBOOK_COLUMNS)
