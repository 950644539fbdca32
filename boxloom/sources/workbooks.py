"""Minimal single-sheet XLSX workbooks, streamed to and from storage by Spark tasks.

A workbook is a ZIP of a few XML parts.  Text cells are inline strings,
numbers are numeric cells and nulls are left empty; characters XML cannot
carry are written as ``_xHHHH_`` escapes, as spreadsheet programs read them.
"""

from __future__ import annotations

import math
import re
import zipfile
import zlib
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame

from boxloom.session import ship_package, spread
from boxloom.sources.packaging import NewFile, filesystem_for

# One header row plus this many data rows fill a sheet.
MAX_DATA_ROWS = 1_048_575
# Larger sheets need the ZIP64 format, which not every spreadsheet program reads.
MAX_PLAIN_SHEET = 2**31 - 1

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)

# Characters that XML can't carry or would change, and underscores that would be read as the start of an escape.
_SPECIAL = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")


def _text(value: str) -> str:
    return escape(_SPECIAL.sub(lambda m: f"_x{ord(m.group(0)):04X}_", value))


def _column(index: int) -> str:
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isinf(value):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{repr(value) if isinstance(value, float) else value}</v></c>'
    text = _text(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


class _Workbook:
    """One workbook whose sheet is written row by row."""

    def __init__(self, filesystem, final: str, sheet: str, header: list[str], large: bool):
        self.file = NewFile(filesystem, final)
        self.zip = zipfile.ZipFile(self.file.stream, "w", compression=zipfile.ZIP_DEFLATED)
        workbook = (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="{_text(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
        )
        self.zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zip.writestr("_rels/.rels", _ROOT_RELS)
        self.zip.writestr("xl/workbook.xml", workbook)
        self.zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self.part = self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=large)
        self.part.write(
            b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        )
        self.letters = [_column(i) for i in range(len(header))]
        self.rows = 0
        self.add(header)

    def add(self, values) -> None:
        self.rows += 1
        n = self.rows
        self.part.write((f'<row r="{n}">' + "".join(_cell(f"{c}{n}", v) for c, v in zip(self.letters, values)) + "</row>").encode())

    def close(self) -> int:
        """Publish the workbook; returns its number of data rows."""
        self.part.write(b"</sheetData></worksheet>")
        self.part.close()
        self.zip.close()
        self.file.publish()
        return self.rows - 1


def write_workbooks(rows: DataFrame, folder: str, sheet: str, header: list[str], order: str) -> DataFrame:
    """Write each ``path`` group of ``rows`` as one workbook below ``folder``, its columns ``header`` sorted by ``order``.

    A row whose ``order`` is null only makes sure its workbook exists.  ``large``
    marks workbooks whose sheet may exceed 2 GiB.  A task holds one batch of rows
    at a time.  Returns (path, row_count); it is computed by this call.
    """
    spark = rows.sparkSession
    ship_package(spark)

    def write(batches):
        filesystem, base = filesystem_for(folder)
        path, book, done = None, None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in header]
            keys = zip(batch.column("path").to_pylist(), batch.column("large").to_pylist(), batch.column("position").to_pylist())
            for (name, large, position), values in zip(keys, zip(*columns)):
                if name != path:
                    if book:
                        done.append({"path": path, "row_count": book.close()})
                    path, book = name, _Workbook(filesystem, f"{base}/{name}", sheet, header, large)
                if position is not None:
                    book.add(values)
        if book:
            done.append({"path": path, "row_count": book.close()})
        yield pa.RecordBatch.from_pylist(done, pa.schema([("path", pa.string()), ("row_count", pa.int64())]))

    arranged = rows.select("path", "large", rows[order].alias("position"), *header).repartition("path").sortWithinPartitions("path", "position")
    report = folder.rstrip("/") + "/_manifest"
    arranged.mapInArrow(write, "path string, row_count bigint").write.parquet(report)
    return spark.read.parquet(report)


BAD_WORKBOOK = "bad_workbook"
_SHEET = "xl/worksheets/sheet1.xml"
_ROWS_PER_BATCH = 10_000


def _sheet_rows(stream):
    """Rows of a sheet as dictionaries from column letters to text; empty cells are absent."""
    table = None
    for event, element in ElementTree.iterparse(stream, events=("start", "end")):
        name = element.tag.rpartition("}")[2]
        if name == "sheetData" and event == "start":
            table = element
        elif name == "row" and event == "end":
            row = {}
            for cell in element:
                text = "".join(part.text or "" for part in cell.iter() if part.tag.rpartition("}")[2] in ("t", "v"))
                row[cell.get("r").rstrip("0123456789")] = _ESCAPE.sub(lambda m: chr(int(m[1], 16)), text)
            yield row
            table.clear()  # rows already read would pile up below it


def read_workbooks(files: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of the workbooks at ``path``, as text: (path, error, *columns), columns being found by their header.

    An empty cell is null, an empty text is not.  Workbooks are read row by row,
    so their size doesn't matter.  One that can't be read ends with a row whose
    ``error`` is 'bad_workbook'; failing storage fails the task instead.  Text must be stored in its cells, as
    ``write_workbooks`` does, and not in a table of shared strings.
    """
    ship_package(files.sparkSession)
    schema = pa.schema([(name, pa.string()) for name in ("path", "error", *columns)])

    def rows(path: str):
        filesystem, place = filesystem_for(path)
        try:
            with filesystem.open_input_file(place) as file, zipfile.ZipFile(file).open(_SHEET) as sheet:
                found = _sheet_rows(sheet)
                letters = {name: letter for letter, name in next(found).items()}
                for row in found:
                    yield {"path": path, **{name: row.get(letters[name]) for name in columns}}
        except (ValueError, KeyError, EOFError, StopIteration, zipfile.BadZipFile, zlib.error, ElementTree.ParseError):
            yield {"path": path, "error": BAD_WORKBOOK}

    def read(batches):
        held = []
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in rows(path):
                    held.append(row)
                    if len(held) == _ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    return spread(files.select("path").distinct(), "path").mapInArrow(read, ", ".join(f"{name} string" for name in schema.names))
