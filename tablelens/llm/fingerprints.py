"""Short fingerprints of texts by one-permutation MinHash.

Each shingle is hashed once; the hash picks one of ``BINS`` bins and the lowest hash
in a bin is its value. An empty bin takes the value of another one, which a hash of
the bin and the attempt names (optimal densification), so short texts compare as
well as long ones. Four low bits of each value are kept: one hex digit per bin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelens.llm.ragged import slices
from tablelens.llm.shingles import SLICE_BYTES, mix, shingles
from tablelens.session import ship_python_code

BINS = 256
EMPTY = np.iinfo(np.uint64).max
CHANCE = 1 / 16  # that two unrelated hex digits agree


def bin_values(texts: pa.Array) -> np.ndarray:
    """The full value of every bin of every text, without empty ones."""
    return np.concatenate([_bin_values(part) for part in slices(texts, SLICE_BYTES)])


def _bin_values(texts: pa.Array) -> np.ndarray:
    found = shingles(texts)
    values = np.full((len(texts), BINS), EMPTY, dtype=np.uint64)
    slot = np.repeat(np.arange(len(texts)), found.lengths) * BINS + (found.values % np.uint64(BINS)).astype(np.int64)
    np.minimum.at(values.reshape(-1), slot, found.values // np.uint64(BINS))
    filled, attempt = values != EMPTY, 0
    row, column = np.nonzero(~filled)
    while len(row):
        donor = (mix(column.astype(np.uint64), attempt) % np.uint64(BINS)).astype(np.int64)
        found_one = filled[row, donor]
        values[row[found_one], column[found_one]] = values[row[found_one], donor[found_one]]
        row, column, attempt = row[~found_one], column[~found_one], attempt + 1
    return values


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: 256 hex digits. Equal texts have equal ones; a null text counts as empty."""
    ship_python_code()

    @F.arrow_udf("string")
    def digits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)
        for texts in batches:
            low = letters[(mix(bin_values(texts)) % np.uint64(16)).astype(np.int64)]
            yield pa.array([row.tobytes().decode() for row in low], pa.string())

    return digits(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two texts from their fingerprints. The share of equal digits is
    corrected for those that agree by chance. Null if either fingerprint is null."""
    ship_python_code()

    @F.arrow_udf("double")
    def estimate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            digits = [np.frombuffer("".join(x.fill_null("-" * BINS).to_pylist()).encode(), dtype=np.uint8)
                      .reshape(-1, BINS) for x in (a, b)]
            share = (digits[0] == digits[1]).mean(axis=1) if len(a) else np.empty(0)
            known = a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False)
            yield pa.array(np.clip((share - CHANCE) / (1 - CHANCE), 0, 1), mask=~known)

    return estimate(left, right)
