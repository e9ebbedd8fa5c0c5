"""Readers and writers: Parquet tables, uploaded files, and result sinks."""

from tablelens.sources.tables import ROW, data_columns, read_parquet, read_table, table_path

__all__ = ["ROW", "data_columns", "read_parquet", "read_table", "table_path"]
