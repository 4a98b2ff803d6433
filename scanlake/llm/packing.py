"""Packing documents into token sequences of a fixed length by bounded-space best fit.

Each task keeps a fixed number of sequences open. Bit f of an integer is set while a sequence with f free places is
open, so the tightest place for a piece is one shift and one lowest-bit lookup away. When too many are open, the
fullest closes. Tasks never exchange tokens; each leaves at most that number of sequences partly filled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from scanlake.llm.texts import WordTable, cut_words, filled, per_text, text_slices

END_ID = 2


#: how byte-level BPE cuts a text before merging
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_tokenizer(ranks: bytes, special: str = "<|endoftext|>") -> Encoding:
    """Byte-level BPE from lines of base64 token and rank; ``special`` takes the id after the last rank."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={special: len(merges)})


class WordEncoder:
    """Ids of many words at once; all but a text's first word start with a space."""

    def __init__(self, tokenizer: Encoding):
        self.tokenizer = tokenizer
        self.sizes = np.array([len(tokenizer.decode_single_token_bytes(i)) for i in range(tokenizer.n_vocab)])

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, allowed_special="all")

    def __call__(self, words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        counts = np.zeros(len(words), np.int64)
        spaced = np.array([w[:1] == " " for w in words], bool)
        first = {k: self.whole(words[k]) for k in np.flatnonzero(~spaced).tolist()}
        blocks, at = [], np.flatnonzero(spaced)
        for k in range(0, len(at), 2000):
            block = [words[j] for j in at[k:k + 2000].tolist()]
            found = np.array(self.whole("".join(block)), np.int32)
            # no token reaches over a space, so the words' bytes say which tokens are theirs
            ends = np.searchsorted(np.cumsum(self.sizes[found]), np.cumsum([len(w.encode()) for w in block])) + 1
            blocks.append(found)
            counts[at[k:k + 2000]] = np.diff(ends, prepend=0)
        for k, found in first.items():
            counts[k] = len(found)
        values = np.zeros(int(counts.sum()), np.int32)
        of_spaced = np.repeat(spaced, counts)
        values[of_spaced] = np.concatenate(blocks) if blocks else []
        values[~of_spaced] = list(chain.from_iterable(first.values()))
        return counts, [values]


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.free_sizes, self.by_free, self.n_open, self.n_begun = 0, [[] for _ in range(length + 1)], 0, 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_sizes ^= 1 << free
        self.n_open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece of ``size`` tokens, and its place there."""
        fitting = self.free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.length, self.n_begun
            self.n_begun += 1
        left = free - size
        if left:
            if self.n_open == self.most_open:
                fullest = (self.free_sizes & -self.free_sizes).bit_length() - 1
                if left <= fullest:  # the sequence just filled is the fullest itself
                    return number, self.length - free
                self._take(fullest)
            self.by_free[left].append(number)
            self.free_sizes |= 1 << left
            self.n_open += 1
        return number, self.length - free


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 1024, end_id: int = END_ID,
                   most_open: int = 1024) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, tokens, sequence_id, offset.

    A document is its ids and ``end_id``; a null or empty text is that id alone. Only documents longer than a sequence
    are cut: all their pieces fill a sequence but the first, which takes what is left over. ``tokens`` holds the
    piece's ids as little-endian unsigned 32-bit integers. The pieces of an Arrow batch are placed longest first.
    Repeated rows are packed again; other columns are ignored.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(byte_tokenizer(ranks.value))
        table = WordTable(encoder, 1)
        open_sequences = OpenSequences(length, most_open)
        first_number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch, max_bytes=16 << 20):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), document_ids(filled(part.column("text")), table, encoder.whole)):
                    ids = np.append(ids, end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
                    rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                rows.sort(key=lambda row: -row[3])
                placed = [open_sequences.place(row[3]) for row in rows]
                columns = [*zip(*rows), [first_number + p[0] for p in placed], [p[1] for p in placed]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SCHEMA.types)], SCHEMA.names)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, tokens binary, "
                                "sequence_id bigint, offset bigint")


SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("tokens", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def document_ids(texts: pa.Array, table: WordTable, encode) -> Iterator[np.ndarray]:
    """Ids of each text. The tokenizer splits before every single space, so words are encoded apart and remembered."""
    cut, n_words, words = cut_words(texts)
    begins = np.zeros(len(words), bool)
    begins[(np.cumsum(n_words) - n_words)[n_words > 0]] = True
    spaced = pc.binary_join_element_wise(pc.if_else(pa.array(begins), "", " "), words, "")
    counts, (ids,) = table.lookup(spaced)
    found = iter(per_text(ids, counts, n_words))
    for is_cut, text in zip(cut, texts):
        yield next(found) if is_cut else np.array(encode(text.as_py()), np.int32)


def packed_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
