"""References between tables against a plain search, and label spellings."""

from __future__ import annotations

import random
from collections import Counter

from tablelens.operators.labels import label_spellings, unite_labels
from tablelens.operators.references import references
from tablelens.plans.cleaning import LABEL_COLUMNS, united_labels


def _plain_references(tables):
    columns = {}
    for name, (rows, types) in tables.items():
        for i, (column, kind) in enumerate(types):
            columns[name, column] = (kind, [r[i] for r in set(rows)])
    found = set()
    for key, (key_kind, key_cells) in columns.items():
        if not key_cells or None in key_cells or len(set(key_cells)) < len(key_cells):
            continue
        for column, (kind, cells) in columns.items():
            filled = [v for v in cells if v is not None]
            lost = [v for v in filled if v not in set(key_cells)]
            if column != key and kind == key_kind and filled and len(lost) * 20 <= len(filled):
                found.add((*column, *key, len(filled), len(lost), len(set(lost))))
    return found


def test_references_equal_a_plain_search(spark):
    draw = random.Random(3)
    stores = [(f"s{i}", i, f"s{(i + 1) % 40}") for i in range(40)] + [("s1", 1, "s2")]
    sales = [(draw.choice([None, *(f"s{i}" for i in range(40))]), draw.randrange(40), i) for i in range(400)]
    # Just 5% of references lead nowhere; one more would be too many. Text and numbers never match.
    visits = [(f"s{i % 40}" if i >= 5 else f"lost{i % 2}", str(i % 40), i) for i in range(100)]
    almost = [(f"s{i % 40}" if i >= 6 else "lost", None, i) for i in range(100)]
    tables = {
        "stores": (stores, [("code", "string"), ("number", "bigint"), ("next", "string")]),
        "sales": (sales, [("code", "string"), ("number", "bigint"), ("id", "bigint")]),
        "visits": (visits, [("code", "string"), ("number", "string"), ("id", "bigint")]),
        "almost": (almost, [("code", "string"), ("nothing", "string"), ("id", "bigint")]),
        "empty": ([], [("code", "string")]),
    }
    frames = {name: spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in types)) for name, (rows, types) in tables.items()}
    got = references(frames).collect()
    expected = _plain_references(tables)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert ("visits", "code", "stores", "code", 100, 5, 2) in expected


def test_spellings_unite_by_case_spacing_and_composition(spark):
    # made-up labels; the last three are one word with a composed or a separate accent
    cells = ["North East", "North East", " north  east ", "NORTH EAST", "South", "south", "NA", " ", None, "Café", "Café", "CAFÉ"]
    table = spark.createDataFrame([(c, i) for i, c in enumerate(cells)], "`the.region` string, id int")
    found = label_spellings(table, ["the.region"])
    got = {r.spelling: (r.cells, r.label) for r in found.collect()}
    assert got == {
        "North East": (2, "North East"), " north  east ": (1, "North East"), "NORTH EAST": (1, "North East"),
        "South": (1, "South"), "south": (1, "South"),
        "Caf\u00e9": (1, "CAF\u00c9"), "Cafe\u0301": (1, "CAF\u00c9"), "CAF\u00c9": (1, "CAF\u00c9")}
    united = unite_labels(table, found, ["the.region"])
    assert [r[0] for r in united.orderBy("id").collect()] == [got[c][1] if c in got else c for c in cells]
    assert label_spellings(united, ["the.region"]).where("spelling != label").count() == 0


def test_written_tables_differ_in_labels_only(spark, sf001, tmp_path):
    labels = {(r.table_name, r.column_name, r.spelling): r for r in united_labels(spark, sf001, str(tmp_path)).collect()}
    for name, columns in LABEL_COLUMNS.items():
        stored, written = (spark.read.parquet(f"{root}/{name}.parquet") for root in (sf001, str(tmp_path)))
        assert written.columns == stored.columns
        others = [c for c in stored.columns if c not in columns]
        assert written.select(others).exceptAll(stored.select(others)).isEmpty() and written.count() == stored.count()
        for c in columns:
            counted = Counter(r[0] for r in stored.select(c).collect())
            expected = Counter()
            for value, n in counted.items():
                known = labels.get((name, c, value))
                assert known is None or known.cells == n
                expected[known.label if known else value] += n
            assert Counter(r[0] for r in written.select(c).collect()) == expected
