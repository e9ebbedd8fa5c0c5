"""Records of large comma-separated files whose quoted text runs over many lines.

Spark splits a text file anywhere, and a split alone doesn't tell whether its first
line starts a record or goes on inside a quoted field. The quotes tell: a field is open
wherever an odd number of them came before. So a first scan finds per split only whether
its number of quotes is odd and whether a field open at its start ends in it. From these
two bits per split the driver works out how every split begins. A second scan then
parses all splits side by side. A record that crosses splits leaves one piece in each of
them, and these few pieces are put together afterwards.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import ship_python_code, write_and_reread

BATCH_BYTES = 1 << 23
Split = tuple[str, int]


def _lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Lines as bytes with their file and split. They belong to a session of their own, whose settings
    keep the splits the same in every scan, even if executors come or go between two scans."""
    fixed = spark.newSession()
    fixed.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    fixed.conf.set("spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))
    fixed.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return fixed.read.option("lineSep", "\n").text(list(files)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Split, pa.Array, np.ndarray]]:
    """Neighbouring lines of one split, with the number of quotes in each."""
    for batch in batches:
        path, split = batch.column("path").dictionary_encode(), batch.column("split").to_numpy()
        quotes = pc.count_substring(batch.column("line"), '"').to_numpy(zero_copy_only=False)
        file = path.indices.to_numpy()
        starts = np.flatnonzero((np.diff(file, prepend=-1) != 0) | (np.diff(split, prepend=-1) != 0)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(split)]):
            yield ((path.dictionary[int(file[start])].as_py(), int(split[start])),
                   batch.column("line").slice(start, stop - start), quotes[start:stop])


def _quote_parity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: is its number of quotes odd, and does a field that is open at its start end in it?"""
    found: dict[Split, tuple[bool, bool]] = {}
    for key, _, quotes in _runs(batches):
        odd, closes = found.get(key, (False, False))
        after = (np.cumsum(quotes) + odd) % 2 == 1
        found[key] = bool(after[-1]), closes or bool(after.any())
    yield pa.RecordBatch.from_pylist(
        [{"path": p, "split": s, "odd": odd, "closes": closes} for (p, s), (odd, closes) in found.items()],
        pa.schema([("path", pa.string()), ("split", pa.int64()), ("odd", pa.bool_()), ("closes", pa.bool_())]))


def _open_records(splits: list) -> dict[Split, int]:
    """For every split that begins inside a record: the split in which that record started."""
    inside: dict[Split, int] = {}
    file, owner = None, None
    for s in sorted(splits, key=lambda s: (s.path, s.split)):
        if s.path != file:
            file, owner = s.path, None
        if owner is not None:
            inside[s.path, s.split] = owner
        if (owner is not None) == s.odd:
            owner = None
        elif owner is None or s.closes:
            owner = s.split
    return inside


def _parse(text: bytes, encoding: str) -> list[list[str]]:
    csv.field_size_limit(sys.maxsize)
    lines = (f"{line}\n" for line in text.decode(encoding, "replace").split("\n"))
    return [fields for fields in csv.reader(lines) if fields]


PARSED = pa.schema([("path", pa.string()), ("split", pa.int64()), ("place", pa.int64()),
                    ("fields", pa.list_(pa.string())), ("owner", pa.int64()), ("piece", pa.binary())])
PARSED_SQL = "path string, split bigint, place bigint, fields array<string>, owner bigint, piece binary"


def quoted_records(spark: SparkSession, files: Sequence[str], encoding: str = "utf-8") -> DataFrame:
    """Records of comma-separated files, read by many tasks each.

    Fields are quoted by RFC 4180: quotes stand around a whole field, and one inside it is doubled. Returns
    path, split (the byte at which the split with the record's first line starts), place (the record's number in that
    split, from 0) and fields (texts as they are, an empty one for an empty field). The header is a record like
    any other. Blank lines between records are skipped; a file without records gives no rows. A last record whose
    quote is never closed goes on to the end of its file. The driver holds one small entry per split.
    """
    ship_python_code()
    lines = _lines(spark, files)
    inside = _open_records(lines.mapInArrow(
        _quote_parity, "path string, split bigint, odd boolean, closes boolean").collect())

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece(key: Split, owner: int, place: int | None, waiting: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"path": key[0], "split": key[1], "place": place, "owner": owner,
                                                "piece": b"\n".join(waiting)}], PARSED)

        now: Split | None = None
        owner: int | None = None
        place, waiting = 0, []
        for key, run, quotes in _runs(batches):
            if key != now:
                if waiting:
                    yield piece(now, now[1] if owner is None else owner, place if owner is None else None, waiting)
                now, owner, place, waiting, odd = key, inside.get(key), 0, [], key in inside
            after = (np.cumsum(quotes) + odd) % 2
            odd, ends, texts = int(after[-1]), np.flatnonzero(after == 0), run.to_pylist()
            if not len(ends):
                waiting += texts
                continue
            first, last = 0, int(ends[-1]) + 1
            if owner is not None:
                first = int(ends[0]) + 1
                yield piece(key, owner, None, waiting + texts[:first])
                owner, waiting = None, []
            records = _parse(b"\n".join(waiting + texts[first:last]), encoding)
            waiting, n = texts[last:], len(records)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(key[0], n), pa.repeat(pa.scalar(key[1], pa.int64()), n), pa.array(np.arange(place, place + n)),
                 pa.array(records, pa.list_(pa.string())), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], schema=PARSED)
            place += n
        if waiting:
            yield piece(now, now[1] if owner is None else owner, place if owner is None else None, waiting)

    def parse_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [_parse(text, encoding)[0] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(records, pa.list_(pa.string()))],
                                             ["path", "split", "place", "fields"])

    parsed = write_and_reread(lines.mapInArrow(parse, PARSED_SQL), spark)
    pieces = F.array_sort(F.collect_list(F.struct("split", F.col("piece").cast("string").alias("piece"))))
    joined = (parsed.where("owner is not null").groupBy("path", F.col("owner").alias("split"))
              .agg(F.max("place").alias("place"), F.array_join(pieces["piece"], "\n").cast("binary").alias("text")))
    return (parsed.where("owner is null").select("path", "split", "place", "fields")
            .unionByName(joined.mapInArrow(parse_joined,
                                           "path string, split bigint, place bigint, fields array<string>")))
