"""Texts as hashed runs of five words.

Words are runs of letters, marks and digits in lower case. A text of one to four
words is a single shingle of all its words; one without a word is a single
shingle of its characters, so that only equal ones agree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablelens.llm.ragged import Ragged, aligned_slices, cut, slices

WIDTH = 5
SLICE_BYTES = 1 << 21


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers (the SplitMix64 finalizer)."""
    z = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def shingles(texts: pa.Array) -> Ragged:
    """Hashes of the shingles of each text, in order and with repeats. Every text has one at least."""
    texts = texts.fill_null("")
    parts = cut(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+")
    hashes = np.array([xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in parts.distinct],
                      dtype=np.uint64)
    empty = np.array([not w for w in parts.distinct], dtype=bool)
    text = np.repeat(np.arange(len(texts)), parts.counts)
    word = ~empty[parts.index] if len(parts.index) else np.empty(0, dtype=bool)
    flat, counts = hashes[parts.index[word]], np.bincount(text[word], minlength=len(texts))
    for i in np.flatnonzero(counts == 0):
        # The characters stand in for a word.
        flat = np.insert(flat, counts[:i].sum(), np.uint64(xxhash.xxh3_64_intdigest(texts[i].as_py())))
        counts[i] = 1
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(flat))
    run = np.zeros(len(flat), dtype=np.uint64)
    for step in range(WIDTH):
        inside = at + step < ends
        run[inside] = mix(run[inside] + flat[at[inside] + step], step)
    kept = np.maximum(counts - WIDTH + 1, 1)
    return Ragged(run[at < np.repeat(np.cumsum(counts) - counts + kept, counts)], kept)


class Weighted(NamedTuple):
    """Distinct shingles of each text with their number of occurrences, by text and hash."""

    text: np.ndarray
    hash: np.ndarray
    count: np.ndarray


def distinct_shingles(texts: pa.Array) -> Weighted:
    found = shingles(texts)
    text = np.repeat(np.arange(len(texts)), found.lengths)
    order = np.lexsort((found.values, text))
    text, values = text[order], found.values[order]
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(values, prepend=values[:1]) != 0))
    return Weighted(text[new], values[new], np.diff(new, append=len(values)))


def shingle_sets(texts: pa.Array) -> pa.Array:
    """The distinct shingles of each text as a list."""
    made = []
    for part in slices(texts, SLICE_BYTES):
        found = distinct_shingles(part)
        ends = np.cumsum(np.bincount(found.text, minlength=len(part)))
        made.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(found.hash.view(np.int64))))
    return pa.concat_arrays(made)


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact Jaccard similarity of the shingle sets of each pair of texts."""
    return np.concatenate([_similarities(*part) for part in aligned_slices(left, right, size=SLICE_BYTES)])


def _similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    a, b = distinct_shingles(left), distinct_shingles(right)
    text, values = np.concatenate([a.text, b.text]), np.concatenate([a.hash, b.hash])
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    both = (text[1:] == text[:-1]) & (values[1:] == values[:-1])
    shared = np.bincount(text[1:][both], minlength=len(left))
    return shared / (np.bincount(text, minlength=len(left)) - shared)
