"""Reading CSV files from paths: header grouping, positions and types."""

from __future__ import annotations

from tablelens.sources.files import file_manifest, read_csv_table


def test_csv_files_with_reordered_headers_join_by_name(spark, tmp_path):
    # made-up files: the second lists its columns in another order
    (tmp_path / "a.csv").write_text('id,name,score\n1,x,2.5\n2,"y, z",NA\n3,w,\n')
    (tmp_path / "b.csv").write_text('name,id,score\n"two\nlines",4,7\n')
    table = read_csv_table(spark, str(tmp_path))
    assert dict(table.dtypes) == {"id": "bigint", "name": "string", "score": "double", "_row": "bigint"}
    rows = [(r._row, r.id, r.name, r.score) for r in table.orderBy("_row").collect()]
    assert rows == [(0, 1, "x", 2.5), (1, 2, "y, z", None), (2, 3, "w", None), (3, 4, "two\nlines", 7.0)]


def test_records_are_not_moved_to_get_their_positions(spark, tmp_path):
    # made-up files
    (tmp_path / "a.csv").write_text('id,name\n1,"two\nlines"\n2,x\n')
    (tmp_path / "b.csv").write_text("id,name\n3,y\n")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        table = read_csv_table(spark, str(tmp_path))
        assert [(r._row, r.id) for r in table.orderBy("_row").collect()] == [(0, 1), (1, 2), (2, 3)]
        assert "SortMergeJoin" not in table._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)


def test_file_manifest_from_paths(spark, tmp_path):
    (tmp_path / "ok.csv").write_text("a,b\n1,2\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "notes.txt").write_text("hello")
    got = {r.file_name: (r.status, r.row_count) for r in file_manifest(spark, str(tmp_path)).collect()}
    # Spark's file listing leaves zero-byte files out of a path scan.
    assert got == {"ok.csv": ("ok", 1), "notes.txt": ("unsupported", None)}


def test_workbook_sheet_from_path(spark, tmp_path):
    from test_uploads import _xlsx

    from tablelens.sources.files import read_workbook_table

    # made-up workbook: the requested sheet exists, a token and a gap inside
    book = _xlsx({"Notes": [["n"]], "Transactions": [["Ref", "Amount", "Paid"], ["R1", 5.5, "true"],
                                                      ["R2", "NA", "false"], [None, None, None], ["R3", 7, "TRUE"]]})
    (tmp_path / "book.xlsx").write_bytes(book)
    table = read_workbook_table(spark, str(tmp_path / "book.xlsx"), "Transactions")
    assert dict(table.dtypes) == {"Ref": "string", "Amount": "double", "Paid": "boolean", "_row": "bigint"}
    rows = [(r._row, r.Ref, r.Amount, r.Paid) for r in table.orderBy("_row").collect()]
    assert rows == [(0, "R1", 5.5, True), (1, "R2", None, False), (2, None, None, None), (3, "R3", 7.0, True)]


def test_latin1_csv_files_read_with_their_encoding(spark, tmp_path):
    # made-up files: one in UTF-8, one in Latin-1 with an accented header
    (tmp_path / "u.csv").write_bytes("nom,prix\ncafé,2\n".encode("utf-8"))
    (tmp_path / "v.csv").write_bytes("nom,prix\nthé,3\n".encode("latin-1"))
    table = read_csv_table(spark, str(tmp_path))
    assert sorted((r.nom, r.prix) for r in table.collect()) == [("café", 2), ("thé", 3)]


def test_file_encodings_from_paths(spark, tmp_path):
    from tablelens.sources.files import file_encodings

    # made-up files in three encodings
    (tmp_path / "a.csv").write_bytes(b"x\n1\n")
    (tmp_path / "b.csv").write_bytes("﻿x\né\n".encode("utf-8"))
    (tmp_path / "c.csv").write_bytes("x\né\n".encode("latin-1"))
    got = {r.file_name: (r.encoding, r.has_bom, r.non_ascii) for r in file_encodings(spark, str(tmp_path)).collect()}
    assert got == {"a.csv": ("utf-8", False, False), "b.csv": ("utf-8", True, True),
                   "c.csv": ("latin-1", False, True)}


def test_csv_headers_that_repeat_or_look_internal(spark, tmp_path):
    # made-up file: a repeated header name and names that the reader uses itself
    (tmp_path / "a.csv").write_text("a,a,_id,_path,_place\n1,2,3,x,5\n")
    row = read_csv_table(spark, str(tmp_path)).first()
    assert row.asDict() == {"a": 1, "a.1": 2, "_id": 3, "_path": "x", "_place": 5, "_row": 0}


def test_large_csv_files_are_split_and_keep_row_positions(spark, tmp_path):
    for name, first in (("a", 0), ("b", 300)):
        (tmp_path / f"{name}.csv").write_text("n\n" + "".join(f"{first + i}\n" for i in range(300)))
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for option in before:
        spark.conf.set(option, "200")
    try:
        rows = read_csv_table(spark, str(tmp_path)).collect()
    finally:
        for option, value in before.items():
            spark.conf.set(option, value)
    assert len(rows) == 600 and all(r.n == r._row for r in rows)
