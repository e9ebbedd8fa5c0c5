"""Token counts and ids for BPE vocabularies with word ends.

The vocabulary file is a ``tokenizers`` JSON whose text is lower-cased, cut into
words, digits and symbol runs, and whose last symbol of a word carries an
end-of-word mark. Words wait in one flat array of symbols with a length per word.
In each round every word merges its own lowest-ranked pair, at all places at
once, so a batch of many thousand words takes as many rounds as its slowest word
and not one loop per word. Finished words leave the arrays.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.byte_bpe import PYTHON_SPACE, SPACE
from tablelens.llm.ragged import Ragged, cut, join, slices
from tablelens.session import ship_python_code

NO_PAIR = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable letter by which byte-level vocabularies write each byte:
    printable bytes as themselves, the others as the code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder over one vocabulary file. White space never reaches a token, so
    a text is the sequence of its white-space-separated chunks, and a batch
    encodes each distinct chunk once."""

    def __init__(self, vocabulary: bytes):
        import regex

        spec = json.loads(vocabulary)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], dtype=np.int64)
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        # Strings that the library takes as one token wherever they stand. No white space occurs inside
        # a chunk, so a tab and further white-space letters can mark the place of each, and \n the end of a chunk.
        marks = ("\t" + "".join(more) for n in count() for more in product("\r\v\f", repeat=n))
        self.special = {t["content"]: (mark, t["id"]) for t, mark in zip(spec["added_tokens"], marks)}
        self.split = regex.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|\n|\t[\r\v\f]*|[^{PYTHON_SPACE}\p{{L}}\p{{N}}]+")

    def encode(self, texts: pa.Array) -> Ragged:
        """Token ids of each text; a null text has none."""
        cuts = (cut(part, f"[{SPACE}]+") for part in slices(texts))
        return join([self._encode_chunks(c.distinct).take(c.index).merge(c.counts) for c in cuts])

    def _encode_chunks(self, chunks: list[str]) -> Ragged:
        text = "\n".join([*chunks, ""])
        for special, (mark, _) in self.special.items():
            text = text.replace(special, mark)
        # Letter by letter, as the library lowers: a final sigma is no special case.
        words = self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        marks = {"\n": []} | {mark: [i] for mark, i in self.special.values()}
        index = {w: i for i, w in enumerate([*marks, *set(words).difference(marks)])}
        merged = self.merge([w.encode("utf-8", "surrogatepass") for w in list(index)[len(marks):]])
        ids = Ragged(np.concatenate([np.array(sum(marks.values(), []), dtype=np.int64), merged.values]),
                     np.concatenate([np.array([len(x) for x in marks.values()]), merged.lengths]))
        places = np.fromiter(map(index.__getitem__, words), dtype=np.int64, count=len(words))
        return Ragged(ids.values.astype(np.int32), ids.lengths).take(places).merge(np.diff(np.flatnonzero(places == 0), prepend=-1))

    def _ranks(self, symbols: np.ndarray, at: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place ``at``; pairs across words have none."""
        follower = np.minimum(at + 1, len(symbols) - 1)
        wanted = (symbols[at] << 32) | symbols[follower]
        found = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[found] == wanted) & (word[at] == word[follower]) & (follower > at),
                        self.pair_ranks[found], NO_PAIR)

    def merge(self, words: list[bytes]) -> Ragged:
        """Ids of each word; words aren't empty."""
        if not words:
            return Ragged(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        ranks = self._ranks(symbols, np.arange(len(symbols)), word)
        done_words, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(symbols))
            lowest = np.repeat(lowest, sizes)
            finished = lowest == NO_PAIR
            if finished.any():
                done_words.append(word[finished])
                done_symbols.append(symbols[finished])
                symbols, word, ranks, lowest = (x[~finished] for x in (symbols, word, ranks, lowest))
                if not len(symbols):
                    break
            hit = np.flatnonzero(ranks == lowest)
            # In a run such as "aaaa" the pairs overlap: every second one merges, from the left.
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols[hit] = self.merged[ranks[hit]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hit + 1] = False
            changed = hit - np.arange(len(hit))
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            around = np.concatenate([changed, changed[changed > 0] - 1])
            ranks[around] = self._ranks(symbols, around, word)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return Ragged(symbols[order], np.bincount(word, minlength=len(words)))


def token_counts(df: DataFrame, text: str, vocabulary: bytes, limit: int) -> DataFrame:
    """Count the tokens of every whole text.

    Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than
    ``limit``), replacing columns of those names. A null text counts as empty:
    no bytes and no tokens.
    """
    ship_python_code()

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(vocabulary)
        for texts in batches:
            # Only the lengths outlive a slice.
            yield pa.array(np.concatenate([bpe.encode(part).lengths for part in slices(texts)]).astype(np.int64))

    return df.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"),
                           "n_tokens": count(F.col(text))}).withColumn("over_limit", F.col("n_tokens") > limit)
