"""Helpers shared by the Arrow-batched text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``max_bytes`` of text, or one longer row."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(size, dtype=np.int64) // max_bytes
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(a, b - a)


def filled(column: pa.Array) -> pa.Array:
    """Texts with null as the empty string."""
    return pc.fill_null(column, "")


class WordTable:
    """Remembers an integer sequence for every distinct word, so that repeated words cost one array lookup.

    ``encode`` gets a list of words that it has not seen and returns the length of each word's sequence and ``width``
    arrays with the sequences of all of them, one after the other. The table is emptied when it outgrows
    ``max_words``; that changes only speed.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, list[np.ndarray]]], width: int,
                 max_words: int = 400_000):
        self.encode, self.width, self.max_words = encode, width, max_words
        self.clear()

    def clear(self) -> None:
        self.row: dict[str, int] = {}
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.values = [np.zeros(0, np.int32) for _ in range(self.width)]

    def rows(self, words: list[str]) -> np.ndarray:
        if len(self.row) + len(words) > self.max_words:
            self.clear()
        if new := [w for w in words if w not in self.row]:
            counts, values = self.encode(new)
            first = len(self.row)
            self.row.update(zip(new, range(first, first + len(new))))
            self.starts = np.append(self.starts, len(self.values[0]) + np.cumsum(counts) - counts)
            self.counts = np.append(self.counts, counts)
            self.values = [np.append(old, added.astype(np.int32)) for old, added in zip(self.values, values)]
        return np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Number of values of each word, and the concatenated values of all words."""
        coded = words.dictionary_encode()
        row = self.rows(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        counts = self.counts[row]
        ends = np.cumsum(counts)
        at = np.repeat(self.starts[row] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        return counts, [v[at] for v in self.values]


#: a blank next to another blank, or at either end: such texts can't be cut at single spaces
_UNEVEN = r"^ | $| [\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ] "


def cut_words(texts: pa.Array, whole: str = "") -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between single spaces: which texts were cut, the number of words of each of those, and all their words.

    The others hold runs of blanks that a tokenizer may join, or match ``whole``, so they must be encoded whole.
    """
    even = pc.invert(pc.match_substring_regex(texts, f"{_UNEVEN}|{whole}" if whole else _UNEVEN))
    words = pc.split_pattern(texts.filter(even), " ")
    return (even.to_numpy(zero_copy_only=False), pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64),
            words.flatten())


def per_text(values: np.ndarray, counts: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Cut the values of all words, ``counts`` of them each, into one array per text of ``words`` words."""
    ends = np.append(0, np.cumsum(counts))[np.cumsum(words)]
    return np.split(values, ends[:-1]) if len(ends) else []


def flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the rows, and their values in one array."""
    counts = np.fromiter(map(len, rows), np.int64, len(rows))
    return counts, np.fromiter(chain.from_iterable(rows), np.int32, int(counts.sum()))
