"""Comma-separated records read by many tasks: the same rows as a plain reading of the whole file."""

from __future__ import annotations

import csv
import io
import random

import pytest

from tablelens.sources.files import read_csv_table
from tablelens.sources.records import quoted_records


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _random_rows(seed: int) -> list[list[str]]:
    """Made-up records: quotes, commas, line breaks and blank lines inside fields, some longer than a split."""
    rnd = random.Random(seed)
    parts = ["a", "é", '"', ",", "\n", "\r\n", "\n\n", " ", "", '"\n"', ",\n,", "long\n" * 60]
    weights = [20, 5, 3, 3, 3, 1, 1, 3, 5, 2, 2, 1 if seed % 2 else 0]
    return [[str(i), *("".join(rnd.choices(parts, weights, k=rnd.randint(0, 6))) for _ in range(2))] for i in range(120)]


@pytest.mark.parametrize("seed", range(4))
def test_random_quoting_over_many_splits(spark, tmp_path, small_splits, seed):
    text = io.StringIO()
    csv.writer(text, lineterminator="\r\n" if seed == 3 else "\n").writerows(_random_rows(seed))
    (tmp_path / "a.csv").write_bytes(text.getvalue().encode())
    expected = list(csv.reader(io.StringIO(text.getvalue(), newline="")))
    got = quoted_records(spark, [str(tmp_path / "a.csv")]).orderBy("split", "place").collect()
    assert [r.fields for r in got] == expected
    assert len({r.split for r in got}) > 5


def test_table_with_line_breaks_keeps_rows_and_positions(spark, tmp_path, small_splits):
    # made-up files: one by the rules, one with a quote amid plain text
    rows = _random_rows(1)
    with open(tmp_path / "a.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([["id", "x", "y"], *rows])
    (tmp_path / "b.csv").write_text('id,x,y\n900,5" pipe and 6" pipe,"two\nlines"\n901,7" pipe,z\n')
    table = read_csv_table(spark, str(tmp_path), tokens=["-"], types={"id": "bigint", "x": "string", "y": "string"})
    got = [(r["_row"], r.id, r.x, r.y) for r in table.orderBy("_row").collect()]
    assert got[:120] == [(i, int(a), b or None, c or None) for i, (a, b, c) in enumerate(rows)]
    assert got[120][:2] == (120, 900)


def test_blank_lines_and_an_open_quote(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n\n1,"x"\n\n2,"never closed\n3,y\n')
    (tmp_path / "b.csv").write_text("\n\n")
    got = quoted_records(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).orderBy("split", "place").collect()
    assert [r.fields[0] for r in got] == ["a", "1", "2"]
    assert got[2].fields[1].startswith("never closed\n3,y")
