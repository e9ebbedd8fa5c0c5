"""Uploaded files as Spark tables: a manifest row per file and long
``(file, row, column, value)`` cells for every readable table.

Each upload is one row holding its bytes, so one task decodes one file;
the decoded records come out as ordinary rows and everything after that
(token nulling, typing, duplicate detection, counting) is Spark work that
spreads across files and rows alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.config import CSV_EXTRA_MISSING_TOKENS, FIELD_TOKENS
from tablelens.session import ship_python_code
from tablelens.sources.filebytes import extension, read_upload, unique_names

MANIFEST_SCHEMA = (
    "file_id bigint, file_name string, extension string, size_bytes bigint, status string, "
    "sheet_read string, row_count bigint, column_count int, column_names array<string>, "
    "encoding string, sheets array<string>")

CELL_SCHEMA = (
    "file_id bigint, sheet_read string, row_number bigint, position int, column_name string, "
    "column_key string, value string")

# Tokens that mean "missing" in uploaded comma-separated fields.
CSV_TOKENS = FIELD_TOKENS + CSV_EXTRA_MISSING_TOKENS


def _manifest_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for fid, name, sheet, content in zip(pdf["file_id"], pdf["file_name"], pdf["sheet_name"],
                                             pdf["content"]):
            data = bytes(content) if content is not None else b""
            table = read_upload(name, data, sheet if isinstance(sheet, str) else None)
            shaped = table.status in ("ok", "no_rows")
            out.append({
                "file_id": int(fid), "file_name": name, "extension": extension(name),
                "size_bytes": len(data), "status": table.status,
                "sheet_read": table.sheet,
                "row_count": len(table.rows) if shaped else None,
                "column_count": len(table.header) if shaped else None,
                "column_names": [h.strip() for h in table.header] if shaped else None,
                "encoding": table.encoding, "sheets": table.sheets or [],
            })
        yield pd.DataFrame(out, columns=["file_id", "file_name", "extension", "size_bytes", "status",
                                         "sheet_read", "row_count", "column_count", "column_names",
                                         "encoding", "sheets"])


def _cell_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_id", "sheet_read", "row_number", "position", "column_name", "column_key", "value"]
    for pdf in batches:
        for fid, name, sheet, content in zip(pdf["file_id"], pdf["file_name"], pdf["sheet_name"],
                                             pdf["content"]):
            data = bytes(content) if content is not None else b""
            table = read_upload(name, data, sheet if isinstance(sheet, str) else None)
            if table.status != "ok":
                continue
            names = [h.strip() for h in table.header]
            keys = unique_names(table.header)
            rows = []
            for i, rec in enumerate(table.rows, start=1):
                for j, value in enumerate(rec):
                    rows.append((int(fid), table.sheet, i, j + 1, names[j], keys[j], value))
                if len(rows) >= 50_000:
                    yield pd.DataFrame(rows, columns=cols)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def upload_manifest(uploads: DataFrame) -> DataFrame:
    """One row per upload: extension, size, status, sheet read and shape."""
    ship_python_code()
    src = uploads.select("file_id", "file_name", "sheet_name", "content")
    return src.mapInPandas(_manifest_batches, MANIFEST_SCHEMA)


def upload_cells(uploads: DataFrame) -> DataFrame:
    """One row per data record and header column of every readable upload,
    with the field text exactly as written (null for absent fields)."""
    ship_python_code()
    src = uploads.select("file_id", "file_name", "sheet_name", "content")
    return src.mapInPandas(_cell_batches, CELL_SCHEMA)


def is_csv(name: Column) -> Column:
    return F.lower(name).endswith(".csv")


def is_xlsx(name: Column) -> Column:
    return F.lower(name).endswith(".xlsx")


def encoding_report(uploads: DataFrame) -> DataFrame:
    """Per non-empty CSV upload: UTF-8 when every byte sequence is valid
    UTF-8, else Latin-1; whether it starts with a byte-order mark; whether
    any byte is 0x80 or above. Computed on the JVM from the bytes."""
    rows = uploads.where(is_csv(F.col("file_name")) & (F.length("content") > 0))
    text = F.col("content").cast("string")
    return rows.select(
        "file_id",
        F.when(F.is_valid_utf8(text), "utf-8").otherwise("latin-1").alias("encoding"),
        (F.hex(F.substring("content", 1, 3)) == "EFBBBF").alias("has_bom"),
        # Valid UTF-8 with fewer characters than bytes holds a multi-byte
        # sequence; invalid UTF-8 always holds a byte of 0x80 or above.
        (~F.is_valid_utf8(text) | (F.char_length(text) < F.octet_length("content"))).alias("non_ascii"))
