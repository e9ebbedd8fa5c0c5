"""Row positions across several Parquet files."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq

from tablelens.operators.profile import value_counts
from tablelens.sources.tables import read_parquet


def test_positions_run_across_files_in_name_order(spark, tmp_path):
    folder = tmp_path / "t"
    folder.mkdir()
    # three made-up files written in reverse name order
    for name, start, n in (("part-c.parquet", 7, 4), ("part-a.parquet", 0, 3), ("part-b.parquet", 3, 4)):
        pq.write_table(pa.table({"v": list(range(start, start + n))}), str(folder / name))
    df = read_parquet(spark, str(folder))
    got = sorted((r._row, r.v) for r in df.collect())
    assert got == [(i, i) for i in range(11)]


def test_unpivot_of_a_wide_table_makes_code_that_the_jvm_compiles(spark, capsys):
    columns = [f"c {i}.x" for i in range(18)]
    df = spark.createDataFrame([tuple([float(i) for i in range(17)] + [None])] * 2, ", ".join(f"`{c}` double" for c in columns))
    counts = value_counts(df)
    assert {(r.column_name, r.value, r["count"]) for r in counts.collect()} == {
        (c, str(float(i)) if i < 17 else None, 2) for i, c in enumerate(columns)}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        value_counts(df).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM leaves longer methods to its interpreter.
    assert sizes and max(sizes) <= 8000
