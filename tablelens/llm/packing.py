"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces and a last, shorter one;
no other document is cut. What fits together is a question of lengths alone, and
there are no more distinct lengths than ``capacity``. So one small histogram of the
corpus decides the whole plan: sequence by sequence, the longest piece left is
taken, and a subset-sum table over the lengths left, held as a bit set, finds the
fullest combination for the rest (minimum bin slack). That combination is used as
often as the histogram allows and then removed. The plan is a table of intervals:
the pieces of one length, numbered, know their sequence and place from it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.ragged import sliced_batches
from tablelens.llm.word_bpe import WordBpe
from tablelens.session import ship_python_code, write_and_reread


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The combination of available lengths with the largest sum up to ``room``: (length, copies).

    Bit ``s`` of ``sums`` says that some combination adds up to ``s``. Long lengths come first;
    the search ends once the room can be filled exactly.
    """
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= sums << (length * copies) & mask
            left, copies = left - copies, copies * 2
        if sums >> room & 1:
            break
    total, used = sums.bit_length() - 1, {}
    for length, copies, earlier in reversed(steps):
        if not earlier >> total & 1:
            used[length] = used.get(length, 0) + copies
            total -= length * copies
    return sorted(used.items(), reverse=True)


def packing_plan(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces of a histogram (length: pieces).

    Each row places ``repeat * copies`` pieces of one length, from number ``first_piece`` on: ``copies``
    side by side from ``place`` on, in each of ``repeat`` sequences from ``first_sequence`` on.
    """
    left, given, rows, sequence = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        bin_ = dict(fullest({n: c for n, c in left.items() if c}, capacity - longest))
        left[longest] += 1
        bin_[longest] = bin_.get(longest, 0) + 1
        repeat, place = min(left[n] // copies for n, copies in bin_.items()), 0
        for length, copies in bin_.items():
            rows.append((length, given[length], copies, repeat, sequence, place))
            given[length] += repeat * copies
            left[length] -= repeat * copies
            place += length * copies
            if not left[length]:
                del left[length]
        sequence += repeat
    return pd.DataFrame(rows, columns=["length", "first_piece", "copies", "repeat", "first_sequence", "place"],
                        dtype="int64").sort_values(["length", "first_piece"], ignore_index=True)


def tokenized_pieces(documents: DataFrame, key: str, text: str, vocabulary: bytes, capacity: int,
                     end_id: int) -> DataFrame:
    """Tokenize whole texts and cut those beyond ``capacity``.

    Returns per piece: the key column, piece, start, length, ids_crc32, part and number: the pieces of one
    length in a task are numbered from 0, and ``part`` is the task. A null text is an empty one; it still
    has its end token.
    """
    ship_python_code()
    kept = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.spark_partition_id().alias("_part"))
    kind = kept.schema["_key"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end, seen = WordBpe(vocabulary), np.uint32(end_id).tobytes(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in sliced_batches(batches, "_text", 1 << 20):
            ids = bpe.encode(batch.column("_text"))
            flat, stops = ids.values.astype("<u4").tobytes(), (4 * ids.ends).tolist()
            rows, columns = [], []
            for row, (a, b) in enumerate(zip([0, *stops], stops)):
                whole = flat[a:b] + end
                for at in range(0, len(whole), 4 * capacity):
                    piece = whole[at:at + 4 * capacity]
                    length = len(piece) // 4
                    rows.append(row)
                    columns.append((at // (4 * capacity), at // 4, length, zlib.crc32(piece), seen[length]))
                    seen[length] += 1
            made = np.array(columns, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key").take(pa.array(rows, pa.int64())), pa.array(made[0], pa.int32()), *map(pa.array, made[1:]),
                 batch.column("_part").take(pa.array(rows, pa.int64()))],
                ["_key", "piece", "start", "length", "ids_crc32", "number", "part"])

    return kept.mapInArrow(pieces, f"_key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                   "number bigint, part int").withColumnRenamed("_key", key)


def pack_documents(documents: DataFrame, vocabulary: bytes, *, key: str = "doc_id", text: str = "text",
                   capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns per piece: the key column, piece (from 0), start (tokens of its document before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), sequence_id and offset (its place there;
    a sequence has no gaps). Every document has at least one piece: null and empty texts consist of the end
    token. Repeated rows are documents of their own. An empty table gives no rows.
    """
    pieces = write_and_reread(tokenized_pieces(documents, key, text, vocabulary, capacity, end_id))
    # One row per length and task; running sums turn the tasks' own numbers into numbers over all pieces.
    counts = pieces.groupBy("length", "part").count()
    histogram = {r["length"]: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    plan = packing_plan(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    numbered = (pieces.join(bases, ["length", "part"])
                .select(key, "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("base")).alias("number")))
    if plan.empty:
        return numbered.select(key, "piece", "start", "length", "ids_crc32",
                               F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    ship_python_code()

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        # Intervals in the order of (length, number); each piece belongs to the last that starts at or before it.
        width = max(histogram.values())
        starts = plan["length"].to_numpy() * width + plan["first_piece"].to_numpy()
        for length, number in batches:
            row = plan.iloc[np.searchsorted(starts, length.to_numpy() * width + number.to_numpy(), side="right") - 1]
            nth = number.to_numpy() - row["first_piece"].to_numpy()
            copies = row["copies"].to_numpy()
            yield pd.DataFrame({"sequence_id": row["first_sequence"].to_numpy() + nth // copies,
                                "offset": row["place"].to_numpy() + nth % copies * length.to_numpy()})

    return (numbered.withColumn("_place", place("length", "number"))
            .select(key, "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"))
