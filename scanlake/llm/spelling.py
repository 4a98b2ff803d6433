"""Spelling variants: words one letter apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter takes at most one letter away from a word's letter counts and adds at most
one. The vocabulary is therefore cut by a k-d tree over those counts. A word looks only into boxes that such a change
can reach, and compares its letters in order with the words that it finds there. Trees and searches are kept apart by
word length. A small tree fitted on a sample deals the words out to tasks, and each task grows its own tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.texts import filled, text_slices
from scanlake.session import cut_lineage

#: letters are counted by the last five bits of their code: letters that share a count only make a box match more often
KINDS = 32


def count_words(docs: DataFrame, letters: str = "A-Za-zÀ-ÿ") -> DataFrame:
    """(word, n) for every distinct run of ``letters``, with A-Z lower-cased. Null texts have no words."""
    between = f"[^{letters}]+"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=8 << 20):
                words = pc.split_pattern_regex(pc.ascii_lower(filled(part.column("text"))), between).flatten()
                found = pc.value_counts(words.filter(pc.greater(pc.binary_length(words), 0)))
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Words of one length: their letters, one row per word, and how often each kind of letter occurs (255 at most)."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        self.counts = np.zeros((len(words), KINDS), np.uint8)
        rows = np.arange(len(words))
        for place in range(self.letters.shape[1]):
            kind = self.letters[:, place] % KINDS
            self.counts[rows, kind] += self.counts[rows, kind] < 255
        self.odd = np.packbits(self.counts & 1, axis=1).view(np.uint32)[:, 0]


class LetterTree:
    """A k-d tree over letter counts. Every inner node splits at "at most ``most`` letters of this kind"."""

    def __init__(self, counts: np.ndarray, leaf_rows: int):
        self.nodes: list[tuple[int, int, int, int]] = []
        self.leaves: list[np.ndarray] = []
        todo = [(np.arange(len(counts)), -1, 0)]
        while todo:
            rows, parent, side = todo.pop()
            if parent >= 0:
                self.nodes[parent] = (*self.nodes[parent][:2 + side], len(self.nodes), *self.nodes[parent][3 + side:])
            split = self._split(counts, rows) if len(rows) > leaf_rows else None
            if split is None:
                self.nodes.append((-1, 0, len(self.leaves), 0))
                self.leaves.append(rows)
                continue
            low = counts[rows, split[0]] <= split[1]
            todo += [(rows[low], len(self.nodes), 0), (rows[~low], len(self.nodes), 1)]
            self.nodes.append((*split, 0, 0))

    @staticmethod
    def _split(counts: np.ndarray, rows: np.ndarray) -> tuple[int, int] | None:
        """The most even split, judged on about a thousand rows if those can be split; None for equal counts."""
        for looked_at in (rows[::len(rows) // 1024 + 1], rows):
            seen, best = counts[looked_at], (0.5, None)
            for most in range(int(seen.max())):
                uneven = np.abs((seen <= most).mean(axis=0) - 0.5)
                best = min(best, (uneven.min(), (int(uneven.argmin()), most)), key=lambda b: b[0])
            if best[1]:
                return best[1]
        return None

    def reached(self, counts: np.ndarray, gain: bool, lose: bool) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, rows of ``counts`` that get there by gaining and losing at most one letter each, if allowed to)."""
        todo = [(0, np.arange(len(counts)), np.full(len(counts), gain), np.full(len(counts), lose))]
        while todo:
            node, rows, gains, loses = todo.pop()
            if not len(rows):
                continue
            kind, most, low, high = self.nodes[node]
            if kind < 0:
                yield low, rows
                continue
            has = counts[rows, kind].astype(np.int16)
            is_low = has <= most
            down, up = is_low | loses & (has == most + 1), ~is_low | gains & (has == most)
            todo += [(low, rows[down], gains[down], (loses & is_low)[down]), (high, rows[up], (gains & ~is_low)[up], loses[up])]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters ``a`` becomes that of ``b`` by replacing one letter or, if ``b`` is longer, adding one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    start, end = a == b[:, :-1], (a == b[:, 1:])[:, ::-1]
    run = lambda same: np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))
    return run(start) + run(end) >= a.shape[1]


def near_pairs(queries: Words, points: Words, leaf_rows: int = 64, block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Rows (query, point) one edit apart; points are as long as the queries or one letter longer."""
    same = queries.letters.shape[1] == points.letters.shape[1]
    tree, found = LetterTree(points.counts, leaf_rows), [np.zeros((2, 0), np.int64)]
    for leaf, rows in tree.reached(queries.counts, True, same):
        there = tree.leaves[leaf]
        for k in range(0, len(rows), max(1, block // len(there))):
            some = rows[k:k + max(1, block // len(there))]
            # an edit changes the parity of at most two letter counts
            q, p = np.nonzero(np.bitwise_count(queries.odd[some][:, None] ^ points.odd[there]) <= 1 + same)
            for j in range(0, len(q), step := max(1, 4 * block // points.letters.shape[1])):
                a, b = some[q[j:j + step]], there[p[j:j + step]]
                near = one_edit(queries.letters[a], points.letters[b])
                found.append(np.stack([a[near], b[near]]))
    return tuple(np.concatenate(found, axis=1))


def fit_cells(vocabulary: DataFrame, cell_words: int, sample_words: int) -> dict[int, LetterTree]:
    """For every word length a tree whose leaves hold about ``cell_words`` words, fitted on at most about ``sample_words``."""
    size = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    large = [length for length, n in size.items() if n > cell_words]
    some = vocabulary.where(F.length("word").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(1 + sum(size.values()) // sample_words)) == 0))
    sample: dict[int, list[str]] = {length: [] for length in size}
    for row in some.select("word").toLocalIterator() if large else ():
        sample[len(row["word"])].append(row["word"])
    return {length: LetterTree(Words(sorted(words)).counts if words else np.zeros((0, KINDS), np.uint8),
                               max(16, len(words) * cell_words // size[length])) for length, words in sample.items()}


def near_words(vocabulary: DataFrame, cell_words: int = 1 << 15, sample_words: int = 100_000) -> DataFrame:
    """(word, near, near_n) for every two words of ``vocabulary`` (word, n; each word once) that are one edit apart.

    The edit inserts, deletes or replaces one code point. Each task searches one length and one cell of it. Words with
    the same letter counts can't be told apart by a tree and share a leaf.
    """
    cells = fit_cells(vocabulary, cell_words, sample_words)
    key = ["length", "cell", "home", "word", "n"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pc.utf8_length(batch.column("word")).to_numpy(zero_copy_only=False)
            for own in np.unique(length):
                rows = batch.take(pa.array(np.flatnonzero(length == own)))
                counts = Words(rows.column("word").to_pylist()).counts
                home = np.zeros(len(counts), np.int64)
                for cell, there in cells[own].reached(counts, False, False):
                    home[there] = cell
                for other in (own, own + 1):
                    for cell, there in cells[other].reached(counts, True, own == other) if other in cells else ():
                        part = rows.take(pa.array(there))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(there), other, np.int32)), pa.array(np.full(len(there), cell, np.int32)),
                             pa.array((home[there] == cell) & (own == other)), part.column("word"), part.column("n")], key)

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        length, home = pc.utf8_length(group["word"]), group["home"]
        points, found = group.filter(home), []
        there = Words(points["word"].to_pylist()) if len(points) else None
        for own in pc.unique(length).to_pylist() if there else ():
            queries = group.filter(pc.equal(length, own))
            a, b = near_pairs(Words(queries["word"].to_pylist()), there)
            a, b = queries.take(pa.array(a)), points.take(pa.array(b))
            found.append([a["word"], b["word"], b["n"]])
            if own < there.letters.shape[1]:
                found.append([b["word"], a["word"], a["n"]])
        tables = [pa.table(columns, ["word", "near", "near_n"]) for columns in found]
        return pa.concat_tables(tables) if tables else pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})

    dealt = vocabulary.select("word", "n").mapInArrow(deal, "length int, cell int, home boolean, word string, n bigint")
    return dealt.groupBy("length", "cell").applyInArrow(search, "word string, near string, near_n bigint")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last form reached from each word. Forms must not lead in a circle."""
    found = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = cut_lineage(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not found.where("moved").limit(1).count():
            return found.select("word", "root")
        found = found.select("word", "root")


def group_spellings(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word of ``docs`` (text): word, form, root, n, n_near, form_n.

    Words have at least ``min_letters`` letters and ``min_count`` occurrences ``n``. ``n_near`` counts the words one edit
    away. The most frequent of them (ties: the first in code-point order) is the word's ``form`` if it occurs at least
    ``ratio`` times as often, else form and form_n are null. ``root`` is where following forms ends: the word itself if it
    has none. Null and empty texts have no words, other columns are ignored, and an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms can't lead in a circle")
    vocabulary = cut_lineage(count_words(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("top"))
    form_n = F.when(-F.col("top.minus_n") >= ratio * F.col("n"), -F.col("top.minus_n"))
    words = cut_lineage(vocabulary.join(near, "word", "left").select(
        "word", F.when(form_n.isNotNull(), F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), form_n.alias("form_n")))
    roots = follow_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
