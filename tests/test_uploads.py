"""Decoding uploaded bytes: CSV records, encodings, workbooks, manifest."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from tablelens.plans.uploads import audit_sheets, upload_findings
from tablelens.sources import filebytes as FB
from tablelens.sources import uploads as U

UPLOAD_SCHEMA = "file_id bigint, file_name string, sheet_name string, content binary"


def _xlsx(sheets: dict[str, list[list[str | float | None]]]) -> bytes:
    """A minimal made-up workbook with inline strings and numbers."""
    buf = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
                       f'Type="{rel}/worksheet"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        for i, rows in enumerate(sheets.values()):
            xml_rows = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, str):
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f'<worksheet xmlns="{main}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_csv_quotes_line_breaks_and_bom():
    # made-up file bytes for the test
    data = '﻿a,b\r\n"x, y","he said ""hi"""\r\n"multi\nline",2\r\n'.encode("utf-8")
    t = FB.parse_csv(data)
    assert (t.status, t.encoding, t.header) == ("ok", "utf-8", ["a", "b"])
    assert t.rows == [["x, y", 'he said "hi"'], ["multi\nline", "2"]]


def test_csv_latin1_fallback_and_shapes():
    assert FB.parse_csv("nom,été\n1,2\n".encode("latin-1")).encoding == "latin-1"
    assert FB.parse_csv(b"a,b\n").status == "no_rows"
    assert FB.parse_csv(b"just some words\nmore, words, here\n").status == "unreadable"
    assert FB.parse_csv(b"a,b\n1\n").rows == [["1", None]]


def test_read_upload_statuses():
    assert FB.read_upload("x.txt", b"a", None).status == "unsupported"
    assert FB.read_upload("x.CSV", b"", None).status == "empty"
    assert FB.read_upload("x.xls", b"not a workbook", None).status == "unreadable"
    book = _xlsx({"Transactions": [["Date", "Amount"], ["2024-01-01", 5.5]], "Notes": [["n"]]})
    t = FB.read_upload("b.xlsx", book, "Missing")
    assert (t.status, t.sheet, t.sheets, t.header, t.rows) == \
        ("ok", "Transactions", ["Transactions", "Notes"], ["Date", "Amount"], [["2024-01-01", "5.5"]])
    assert FB.read_upload("b.xlsx", book, "Notes").status == "no_rows"


def test_duplicate_headers_get_suffixes():
    assert FB.unique_names(["a", " a", "b", "a"]) == ["a", "a.1", "b", "a.2"]


def test_manifest_cells_and_encodings(spark):
    # made-up uploads for the test
    book = _xlsx({"S": [["k", "v"], ["a", 1], [None, None], ["NA", 3]]})
    rows = [(1, "one.csv", None, b"p,q\n1,NA\n1,NA\n"), (2, "two.xlsx", "S", book), (3, "three.pdf", None, b"%PDF"),
            (4, "four.csv", None, b""), (5, "five.csv", None, "x\n\xe9\n".encode("latin-1"))]
    uploads = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    man = {r.file_id: (r.status, r.row_count, r.column_count) for r in U.upload_manifest(uploads).collect()}
    assert man == {1: ("ok", 2, 2), 2: ("ok", 3, 2), 3: ("unsupported", None, None), 4: ("empty", None, None),
                   5: ("ok", 1, 1)}
    cells = U.upload_cells(uploads).where(F.col("file_id") == 2).orderBy("row_number", "position").collect()
    assert [(c.row_number, c.column_name, c.value) for c in cells] == [
        (1, "k", "a"), (1, "v", "1"), (2, "k", None), (2, "v", None), (3, "k", "NA"), (3, "v", "3")]
    enc = {r.file_id: (r.encoding, r.has_bom, r.non_ascii) for r in U.encoding_report(uploads).collect()}
    assert enc == {1: ("utf-8", False, False), 5: ("latin-1", False, True)}


def test_damaged_files_are_rejected_not_raised():
    # Made-up damage: bytes of a packed sheet overwritten, a text that isn't there, and a very long field.
    book = _xlsx({"A": [["x", "y"], ["1", "2"]] * 50, "B": [["z"], ["3"]]})
    for at in range(0, len(book), 7):
        broken = bytearray(book)
        broken[at:at + 5] = b"\xff\x00\xff\x00\xff"
        assert FB.read_upload("a.xlsx", bytes(broken), None).status in ("ok", "no_rows", "unreadable")
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name).replace(b't="inlineStr"><is><t>x</t></is>', b't="s"><v>7</v>'))
    assert FB.read_upload("a.xlsx", buf.getvalue(), None).status == "unreadable"
    assert FB.read_upload("a.xlsx", buf.getvalue(), "B").status == "ok"
    long = "x" * 200_000
    assert FB.read_upload("a.csv", f"a,b\n{long},1\n".encode(), None).rows == [[long, "1"]]


def test_every_sheet_has_a_scorecard(spark, tmp_path):
    # Made-up workbook: one amount far off and a repeated row, a sheet with its header only, one without cells.
    rows = [["name", "amount"]] + [[f"n{i % 7}", 10.0 + i % 5] for i in range(30)] + [["n1", 900.0], ["n1", 900.0], [None, 12.0]]
    book = _xlsx({"Main": rows, "Head": [["only", "header"]], "None": []})
    uploads = spark.createDataFrame(
        [(7, "b.XLSX", "u", None, "Head", book), (8, "bad.xlsx", "u", None, None, bytearray(b"no workbook")), (9, "t.csv", "u", None, None, bytearray(b"a\n1\n"))],
        "file_id bigint, file_name string, username string, domain string, sheet_name string, content binary")
    uploads.write.parquet(f"{tmp_path}/upload_files.parquet")
    got = {r.sheet_name: tuple(r)[2:] for r in audit_sheets(spark, str(tmp_path)).collect()}
    left = len({tuple(r) for r in rows[1:]})
    score = round(100 - min(50, 500 / (2 * left)) - min(30, 200 * (33 - left) / 33) - 2 * 2, 1)
    assert got == {"Main": (1, 2, 33, 33 - left, 1, 2, score), "Head": (2, 2, 0, None, None, None, None),
                   "None": (3, 0, 0, None, None, None, None)}
    found = {r.file_id: r for r in upload_findings(spark, str(tmp_path)).collect()}
    assert set(found) == {9} and found[9].quality_issues == 0


def test_equal_rows_of_a_file_are_found_once_for_count_and_table(spark):
    from tablelens.plans.uploads import distinct_rows, upload_duplicates

    rows = [(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (1, 4, "a"), (2, 1, None), (2, 2, "a")]
    clean = spark.createDataFrame([(f, r, 0, v) for f, r, v in rows], "file_id long, row_number long, position int, clean string")
    found = distinct_rows(clean)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3), (1, 2, 1), (2, 1, 1), (2, 2, 1)]
    assert sorted(map(tuple, upload_duplicates(found).collect())) == [(1, 2), (2, 0)]
