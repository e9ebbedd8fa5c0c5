"""Uploads cleaned one by one, and uploads of one layout combined."""

from __future__ import annotations

import csv
import datetime as dt
import glob

from tablelens.plans.upload_tables import cleaned_tables, clean_uploads, combine_uploads

SCHEMA = "file_id bigint, file_name string, username string, domain string, sheet_name string, uploaded_at timestamp_ntz, content binary"


def _uploads(spark, texts):
    day = dt.datetime(2024, 1, 31)
    return spark.createDataFrame([(i, f"f{i}.csv", "u", None, None, day - dt.timedelta(days=i), bytearray(t.encode())) for i, t in texts.items()], SCHEMA)


# made-up uploads: a repeated record, gaps of every kind, a column without values, a repeated header, a damaged file
STOCK = 'name,count,day,name,empty\r\n" bolt, ""M4""",4,2024-01-05,x,\r\nnut,NA,2024-01-06,y,\r\nnut,NA,2024-01-06,y,\r\n?,10,,y\r\n'


def test_each_upload_is_cleaned_by_its_own_columns(spark, tmp_path):
    root = str(tmp_path / "in")
    _uploads(spark, {1: STOCK, 2: "name,count\n3,many\n4,few\n", 3: ""}).write.parquet(f"{root}/upload_files.parquet")
    got = clean_uploads(spark, root, str(tmp_path / "out"))
    rows = {(r.file_id, r.row_number, r.position): r for r in got.collect()}
    value = lambda *k: (rows[k].kind, rows[k].number_value, rows[k].time_value, rows[k].text_value, rows[k].filled)
    assert {k[1] for k in rows if k[0] == 1} == {1, 2, 4} and len(rows) == 3 * 5 + 2 * 2
    assert value(1, 1, 1) == ("text", None, None, 'bolt, "M4"', False)
    assert value(1, 4, 1) == ("text", None, None, 'bolt, "M4"', True)
    assert value(1, 2, 2) == ("number", 7.0, None, None, True)
    assert value(1, 1, 3) == ("time", None, dt.datetime(2024, 1, 5), None, False)
    assert value(1, 4, 3) == ("time", None, None, None, False)
    assert value(1, 4, 5) == ("text", None, None, "Unknown", True)
    assert value(2, 1, 1) == ("number", 3.0, None, None, False) and rows[1, 1, 4].column_name == "name"

    # The written table of a file is one comma-separated text with a header.
    (part,) = glob.glob(f"{tmp_path}/out/tables/file_id=1/*.txt")
    with open(part, newline="", encoding="utf-8") as lines:
        header, *records = csv.reader(lines)
    assert header == ["name", "count", "day", "name", "empty"] and len(records) == 3
    assert records[0] == ['bolt, "M4"', "4.0", "2024-01-05 00:00:00", "x", "Unknown"] and records[2][2] == ""
    assert [r.file_id for r in spark.read.parquet(f"{tmp_path}/out/rejected").collect()] == [3]


def test_other_uploads_never_change_a_table(spark):
    alone = cleaned_tables(_uploads(spark, {1: STOCK})).collect()
    beside = cleaned_tables(_uploads(spark, {1: STOCK, 2: STOCK.replace("4", "9")})).where("file_id = 1").collect()
    assert sorted(map(str, alone)) == sorted(map(str, beside))


def test_uploads_of_one_layout_combine_in_any_column_order(spark, tmp_path):
    root = str(tmp_path / "in")
    _uploads(spark, {
        1: "b,a\n1,x\n1,x\n2, NA \n", 2: "a,b\nx,1\nz\n", 3: "A,b\nx,1\n", 4: "k,k\n1,2\n2,1\n", 5: "",
    }).write.parquet(f"{root}/upload_files.parquet")
    got = {(tuple(r.columns), tuple(r["values"])): (r.first_file_id, r.first_row_number, r.copies, r.files)
           for r in combine_uploads(spark, root, str(tmp_path / "out")).collect()}
    assert got == {
        # File 2 was uploaded before file 1.
        (("a", "b"), ("x", "1")): (2, 1, 3, 2), (("a", "b"), (None, "2")): (1, 3, 1, 1), (("a", "b"), ("z", None)): (2, 2, 1, 1),
        (("A", "b"), ("x", "1")): (3, 1, 1, 1), (("k", "k"), ("1", "2")): (4, 1, 1, 1), (("k", "k"), ("2", "1")): (4, 2, 1, 1)}
    assert len(glob.glob(f"{tmp_path}/out/tables/layout=*")) == 3
