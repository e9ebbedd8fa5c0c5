"""Byte-level BPE: texts to token ids and back.

The vocabulary is a rank file: base64 token bytes and a rank per line. A
text is cut by the split pattern below; in each piece the neighbouring pair
whose joined bytes have the lowest rank merges first, the leftmost one of
equals, until no pair is in the vocabulary. A segment tree over the byte
positions of a piece holds the leftmost minimum, so a merge costs a few
logarithmic point updates, however long the piece is. Short pieces run as one
batch of trees in NumPy arrays; a piece of more than ``LONG_PIECE`` bytes gets
a tree of its own.

Pieces repeat far more often than texts, so a batch encodes each distinct piece
once and then looks it up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.ragged import Parts, Ragged, cut, join, slices
from tablelens.session import ship_python_code

LONG_PIECE = 256
BATCH_BYTES = 1 << 17
NO_PAIR = np.iinfo(np.int64).max

# White space as Unicode defines it (Python's own class adds \x1c to \x1f).
# Once as Arrow's regular expressions write it, once as Python's do.
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
PYTHON_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The published split pattern of this vocabulary family.
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{PYTHON_SPACE}\p{{L}}\p{{N}}]+"
                 rf"|[{PYTHON_SPACE}]+(?![^{PYTHON_SPACE}])|[{PYTHON_SPACE}]+")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Bytes of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class ByteBpe:
    """Encoder and decoder over one rank file."""

    def __init__(self, rank_file: bytes):
        import regex

        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pairs = {(self.ranks[t[:i]] << 32) | self.ranks[t[i:]]: rank for t, rank in self.ranks.items()
                      for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pair_keys = np.array(sorted(self.pairs), dtype=np.int64)
        self.pair_ranks = np.array([self.pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.split = regex.compile(SPLIT_PATTERN)

    def encode(self, texts: pa.Array) -> Ragged:
        """Token ids of each text; a null text has none."""
        return join([self._encode(part) for part in slices(texts.fill_null(""))])

    def _encode(self, texts: pa.Array) -> Ragged:
        # Between two spaces the split pattern looks at nothing outside, unless white space
        # stands beside a space; such texts are cut by the pattern as they are.
        spaced = pc.match_substring_regex(texts, f"[{SPACE}] | [{SPACE}]").to_numpy(zero_copy_only=False)
        if not spaced.any():
            return self._encode_parts(cut(texts, " "), lead=True)
        odd = [self.split.findall(t) for t in texts.filter(pa.array(spaced)).to_pylist()]
        distinct = {p: i for i, p in enumerate(dict.fromkeys(p for pieces in odd for p in pieces))}
        parts = Parts(list(distinct), np.array([distinct[p] for pieces in odd for p in pieces], dtype=np.int64),
                      np.array([len(p) for p in odd]))
        plain = self._encode_parts(cut(texts.filter(pa.array(~spaced)), " "), lead=True)
        other = self._encode_parts(parts, lead=False)
        place = np.empty(len(texts), dtype=np.int64)
        place[np.concatenate([np.flatnonzero(~spaced), np.flatnonzero(spaced)])] = np.arange(len(texts))
        return join([plain, other]).take(place)

    def _encode_parts(self, parts: Parts, lead: bool) -> Ragged:
        """Ids of texts from their parts. ``lead``: a space stands before every part but a text's first."""
        index, distinct = parts.index.astype(np.int64), parts.distinct
        if lead:
            first = np.zeros(len(index), dtype=bool)
            first[(np.cumsum(parts.counts) - parts.counts)[parts.counts > 0]] = True
            starts = np.unique(index[first])
            bare = np.zeros(len(distinct), dtype=np.int64)
            bare[starts] = np.arange(len(starts)) + len(distinct)
            index[first] = bare[index[first]]
            distinct = [f" {p}" for p in distinct] + [distinct[i] for i in starts]
        pieces = [self.split.findall(p) for p in distinct]
        known = {p: i for i, p in enumerate({p for parts in pieces for p in parts})}
        ids = self.merge([p.encode("utf-8", "surrogatepass") for p in known])
        places = np.array([known[p] for parts in pieces for p in parts], dtype=np.int64)
        of_parts = ids.take(places).merge(np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)))
        return Ragged(of_parts.values.astype(np.int32), of_parts.lengths).take(index).merge(parts.counts)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def merge(self, pieces: list[bytes]) -> Ragged:
        """Ids of each piece."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        depths = np.where(sizes > LONG_PIECE, 99, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        order, found = [], []
        for depth in np.unique(depths).tolist():
            rows = np.flatnonzero(depths == depth)
            step = 1 if depth == 99 else max(1, BATCH_BYTES >> depth)
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                order.append(part)
                found.append(self._merge_long(pieces[part[0]]) if depth == 99
                             else self._merge_batch([pieces[i] for i in part], sizes[part], depth))
        if not order:
            return Ragged(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))
        return join(found).take(np.argsort(np.concatenate(order)))

    def _keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, size: int) -> np.ndarray:
        """Tree keys: rank first, then position, so that the minimum is the leftmost lowest pair."""
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == wanted, self.pair_ranks[at] * size + position, NO_PAIR)

    def _merge_batch(self, pieces: list[bytes], sizes: np.ndarray, depth: int) -> Ragged:
        """One tree per row, all in flat arrays: ``size + 1`` places a row, the last one for "no neighbour",
        and ``2 * size`` tree nodes a row, the leaves behind their parents."""
        n, size = len(pieces), 1 << depth
        raw = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), dtype=np.uint8).reshape(n, size)
        columns = np.arange(size)
        grid = np.full((n, size + 1), -1, dtype=np.int64)
        grid[:, :size] = np.where(columns < sizes[:, None], self.bytes[raw], -1)
        nodes = np.full((n, 2 * size), NO_PAIR, dtype=np.int64)
        nodes[:, size:] = self._keys(grid[:, :size], grid[:, 1:], columns, size)
        for level in range(depth - 1, -1, -1):
            at = 1 << level
            np.minimum(nodes[:, 2 * at:4 * at:2], nodes[:, 2 * at + 1:4 * at:2], out=nodes[:, at:2 * at])
        symbol, tree = grid.reshape(-1), nodes.reshape(-1)
        after, before = np.tile(np.arange(1, size + 2), n), np.tile(np.arange(-1, size), n)
        rows = np.flatnonzero(nodes[:, 1] != NO_PAIR)
        while len(rows):
            place, root = rows * (size + 1), rows * (2 * size)
            lowest = tree[root + 1]
            rank, left = lowest >> depth, lowest & (size - 1)
            right = after[place + left]
            follower = np.minimum(after[place + right], size)
            symbol[place + left], symbol[place + right] = rank, -1
            after[place + left] = follower
            before[place + follower] = left
            previous = before[place + left]
            tree[root + size + right] = NO_PAIR
            tree[root + size + left] = self._keys(rank, symbol[place + follower], left, size)
            has = np.flatnonzero(previous >= 0)
            behind = previous[has]
            tree[root[has] + size + behind] = self._keys(symbol[place[has] + behind], rank[has], behind, size)
            root, node = np.tile(root, 3), np.concatenate([right, left, np.maximum(previous, 0)]) + size
            for _ in range(depth):
                child = root + (node & -2)
                node >>= 1
                tree[root + node] = np.minimum(tree[child], tree[child + 1])
            rows = rows[tree[rows * (2 * size) + 1] != NO_PAIR]
        live = grid[:, :size] >= 0
        return Ragged(grid[:, :size][live], live.sum(axis=1))

    def _merge_long(self, piece: bytes) -> Ragged:
        n = len(piece)
        size = 1 << (n - 1).bit_length()
        symbol = [*self.bytes[np.frombuffer(piece, dtype=np.uint8)].tolist(), -1]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        none = (NO_PAIR, 0)
        tree = [none] * (2 * size)

        def leaf(at: int) -> tuple[int, int]:
            rank = self.pairs.get((symbol[at] << 32) | symbol[after[at]]) if after[at] < n else None
            return none if rank is None else (rank, at)

        tree[size:size + n] = map(leaf, range(n))
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        while tree[1] != none:
            rank, left = tree[1]
            right = after[left]
            symbol[left], symbol[right] = rank, -1
            after[left] = after[right]
            before[min(after[right], n)] = left
            tree[size + right], tree[size + left] = none, leaf(left)
            if before[left] >= 0:
                tree[size + before[left]] = leaf(before[left])
            for at in (right, left, max(before[left], 0)):
                node = (size + at) >> 1
                while node:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
                    node >>= 1
        ids = np.array([s for s in symbol if s >= 0], dtype=np.int64)
        return Ragged(ids, np.array([len(ids)]))


def token_ids(text: Column, rank_file: bytes) -> Column:
    """Array of token ids of a text column; a null text gives an empty array."""
    ship_python_code()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(rank_file)
        for texts in batches:
            ids = bpe.encode(texts)
            offsets = np.concatenate([[0], ids.ends]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, pa.array(ids.values))

    return encode(text)


def token_bytes(ids: Column, rank_file: bytes) -> Column:
    """The bytes of an array of token ids; null gives null."""
    ship_python_code()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(rank_file)
        for arrays in batches:
            yield pa.array([None if a is None else bpe.decode(a) for a in arrays.to_pylist()], pa.binary())

    return decode(ids)


def encoding_digests(df: DataFrame, text: str, rank_file: bytes) -> DataFrame:
    """Encode every text, decode the ids again and keep short digests of both.

    Adds ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256``, replacing columns of those names. Ids and decoded bytes
    stay inside the task, so nothing of the size of the corpus is moved.
    A null text counts as empty: no tokens and the digests of nothing.
    """
    ship_python_code()

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(rank_file)
        for texts in batches:
            rows = []
            encoded = (ids for part in slices(pa.array(texts, pa.string())) for ids in bpe.encode(part).split())
            for ids in map(np.ndarray.tolist, encoded):
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    # A name longer than all others is free.
    made = "_" * (1 + max(map(len, df.columns)))
    return (df.withColumn(made, digests(F.col(text)))
            .withColumns({c: F.col(made)[c] for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop(made))
