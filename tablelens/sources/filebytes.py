"""Decoding uploaded file bytes: text encoding, comma-separated records and
workbook sheets. Small per-file helpers run inside Spark tasks; the records
they yield are typed, counted and compared by Spark afterwards."""

from __future__ import annotations

import csv
import io
import re
import struct
import sys
import zipfile
import zlib
from dataclasses import dataclass, field
from xml.etree import ElementTree as ET

SUPPORTED_EXTENSIONS = (".csv", ".xlsx", ".xls")
WORKBOOK_EXTENSIONS = (".xlsx", ".xls")

# What reading a damaged or encrypted workbook can raise.
DAMAGE = (zipfile.BadZipFile, zlib.error, struct.error, ET.ParseError, LookupError, ValueError, EOFError, OSError,
          RuntimeError)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def extension(file_name: str) -> str:
    """The last dot-suffix, lower-cased, with the dot ('' when none)."""
    dot = file_name.rfind(".")
    return file_name[dot:].lower() if dot >= 0 else ""


def decode(content: bytes) -> tuple[str, str]:
    """Text of a file and its encoding: UTF-8 when valid (a byte-order mark
    is dropped), else Latin-1, which accepts every byte."""
    try:
        return content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "latin-1"


@dataclass
class Table:
    """A parsed sheet or CSV file: header names and data records."""

    status: str
    header: list[str] = field(default_factory=list)
    rows: list[list[str | None]] = field(default_factory=list)
    sheet: str | None = None
    sheets: list[str] = field(default_factory=list)
    encoding: str | None = None


def unique_names(names: list[str]) -> list[str]:
    """Trim header names; a repeated name gets .1, .2 ... in order."""
    seen: dict[str, int] = {}
    out = []
    for raw in names:
        name = raw.strip()
        if name in seen:
            seen[name] += 1
            candidate = f"{name}.{seen[name]}"
            while candidate in seen:
                seen[name] += 1
                candidate = f"{name}.{seen[name]}"
            seen[candidate] = 0
            out.append(candidate)
        else:
            seen[name] = 0
            out.append(name)
    return out


def parse_csv(content: bytes) -> Table:
    """RFC 4180 records (quoted commas, doubled quotes, line breaks; CRLF or
    LF). Blank lines are skipped. A file is unreadable when it has no header
    or a record has more fields than the header."""
    text, enc = decode(content)
    # Fields may be of any length.
    csv.field_size_limit(sys.maxsize)
    try:
        records = [r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r]
    except csv.Error:
        return Table("unreadable", encoding=enc)
    if not records:
        return Table("unreadable", encoding=enc)
    header = records[0]
    body = records[1:]
    width = len(header)
    if any(len(r) > width for r in body):
        return Table("unreadable", encoding=enc)
    rows = [r + [None] * (width - len(r)) for r in body]
    return Table("ok" if rows else "no_rows", header=header, rows=rows, encoding=enc)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref.upper())
    n = 0
    for ch in letters.group(0) if letters else "A":
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ET.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def workbook_sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = {}
    if "xl/_rels/workbook.xml.rels" in zf.namelist():
        for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship"):
            target = rel.get("Target", "")
            rels[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    out = []
    for i, sheet in enumerate(book.iter(f"{_MAIN}sheet")):
        rid = sheet.get(f"{_REL}id")
        out.append((sheet.get("name", ""), rels.get(rid, f"xl/worksheets/sheet{i + 1}.xml")))
    return out


def parse_workbook(content: bytes, requested: str | None) -> Table:
    """The requested sheet if the workbook has it, else the first sheet.
    The first row is the header; data rows run to the last row holding any
    cell. Shared and inline strings, numbers as stored text."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        sheets = workbook_sheets(zf)
    except DAMAGE:
        return Table("unreadable")
    if not sheets:
        return Table("unreadable")
    names = [s for s, _ in sheets]
    chosen = requested if requested in names else names[0]
    try:
        return read_sheet(zf, dict(sheets)[chosen], chosen, names)
    except DAMAGE:
        return Table("unreadable", sheets=names)


def read_sheet(zf: zipfile.ZipFile, part: str, chosen: str, names: list[str]) -> Table:
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text_of(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
    sheet = ET.fromstring(zf.read(part))
    grid: dict[int, dict[int, str | None]] = {}
    for row in sheet.iter(f"{_MAIN}row"):
        r = int(row.get("r", len(grid) + 1))
        cells: dict[int, str | None] = {}
        for j, c in enumerate(row.iter(f"{_MAIN}c")):
            col = _col_index(c.get("r")) if c.get("r") else j
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "inlineStr":
                value = _text_of(c.find(f"{_MAIN}is")) if c.find(f"{_MAIN}is") is not None else None
            elif kind == "s" and v is not None and v.text is not None:
                value = shared[int(v.text)]
            else:
                value = v.text if v is not None else None
            if value is not None:
                cells[col] = value
        if cells:
            grid[r] = cells
    if not grid:
        return Table("no_rows", sheet=chosen, sheets=names)
    first = min(grid)
    head = grid[first]
    cols = sorted(head)
    header = [head[c] for c in cols]
    last = max(grid)
    rows = [[grid.get(r, {}).get(c) for c in cols] for r in range(first + 1, last + 1)]
    return Table("ok" if rows else "no_rows", header=header, rows=rows, sheet=chosen, sheets=names)


def read_upload(file_name: str, content: bytes | None, sheet_name: str | None) -> Table:
    """Status and table of one upload: unsupported, empty, unreadable,
    no_rows or ok."""
    ext = extension(file_name)
    if ext not in SUPPORTED_EXTENSIONS:
        return Table("unsupported")
    if not content:
        return Table("empty")
    if ext in WORKBOOK_EXTENSIONS:
        return parse_workbook(content, sheet_name)
    return parse_csv(content)
