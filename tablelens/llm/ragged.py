"""Lists of different lengths as one flat array with a length per list, and
texts as indices into their distinct parts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES, TEXT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", 1 << 23


class Ragged(NamedTuple):
    values: np.ndarray
    lengths: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.lengths)

    def take(self, index: np.ndarray) -> Ragged:
        """The lists at ``index``, in that order."""
        lengths, starts = self.lengths[index], (self.ends - self.lengths)[index]
        shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return Ragged(self.values[np.arange(len(shift)) + shift], lengths)

    def merge(self, counts: np.ndarray) -> Ragged:
        """Join neighbouring lists: the first ``counts[0]`` ones, the next ``counts[1]``, and so on."""
        ends = np.concatenate([[0], self.ends])
        return Ragged(self.values, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])]))

    def split(self) -> list[np.ndarray]:
        return np.split(self.values, self.ends[:-1]) if len(self.lengths) else []


def join(lists: list[Ragged]) -> Ragged:
    """All lists of several ragged arrays, one after the other."""
    return Ragged(np.concatenate([x.values for x in lists]), np.concatenate([x.lengths for x in lists]))


def aligned_slices(*columns: pa.Array, size: int = 1 << 23) -> Iterator[list[pa.Array]]:
    """Rows of text columns in groups of about ``size`` bytes, so that memory follows neither their number nor
    their lengths. A longer row is a group of its own; without rows there is one empty group."""
    lengths = sum(pc.binary_length(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    before = np.concatenate([[0], np.cumsum(lengths)])
    starts = np.flatnonzero(np.diff(before[:-1] // size, prepend=-1)).tolist() or [0]
    for start, stop in zip(starts, [*starts[1:], len(lengths)]):
        yield [c.slice(start, stop - start) for c in columns]


def slices(texts: pa.Array, size: int = 1 << 23) -> Iterator[pa.Array]:
    return (part for part, in aligned_slices(texts, size=size))


def sliced_batches(batches: Iterator[pa.RecordBatch], text: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Batches cut by the size of a text column, so that what is made from one slice is gone before the next.
    Arrow's pool keeps freed memory for itself, so it is told to give that back after every slice."""
    for batch in batches:
        start = 0
        for texts in slices(batch.column(text), size):
            yield batch.slice(start, len(texts))
            start += len(texts)
            pa.default_memory_pool().release_unused()


class Parts(NamedTuple):
    """Texts cut into parts: the distinct parts, each place's index into them, and places per text."""

    distinct: list[str]
    index: np.ndarray
    counts: np.ndarray


def cut(texts: pa.Array, pattern: str) -> Parts:
    """Cut texts at every match of a pattern, which is dropped. A null text counts as empty."""
    split = pc.split_pattern if len(pattern) == 1 else pc.split_pattern_regex
    lists = split(texts.fill_null(""), pattern=pattern)
    encoded = lists.flatten().dictionary_encode()
    return Parts(encoded.dictionary.to_pylist(), encoded.indices.to_numpy(), lists.value_lengths().to_numpy())


@contextmanager
def small_batches(spark: SparkSession, size: int = TEXT_BATCH) -> Iterator[None]:
    """Jobs that run inside get batches of about ``size`` bytes at most, however long the texts of a row are."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)
