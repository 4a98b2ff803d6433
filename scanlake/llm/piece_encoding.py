"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

The model's compiled character map rewrites the text by longest prefix and records where every written character came
from. Each piece covers a stretch of the rewritten text; that record carries the stretch back to bytes of the original.
Pieces adjoin, so the end of each one is enough: a piece starts where the one before it ends.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm.texts import WordTable, cut_words, filled, flat, per_text, text_slices

SPACE = "▁"
MARK = SPACE.encode()
#: normaliser settings that change nothing: no character map, no space before the text, blanks kept and not marked
AS_WRITTEN = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])


def _model_bytes(spark: SparkSession, path: str) -> Broadcast:
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of every field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        found = shift = 0
        while True:
            byte = message[at]
            found, shift, at = found | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return found

    while at < len(message):
        key = number()
        size = {0: None, 1: 8, 5: 4}[key & 7] if key & 7 != 2 else number()
        if size is None:
            yield key >> 3, number()
        else:
            yield key >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """The rewriting rules of a model: a compiled map from byte sequences to their replacements, and what becomes of blanks.

    The map is a double-array trie. An entry holds, from the upper bits, an offset to its children, a bit that scales
    this offset, a bit for "a replacement ends here", and the byte that leads to the entry.
    """

    def __init__(self, model: bytes):
        rules = {2: b"", 3: 1, 4: 1, 5: 1}
        for number, value in fields(model):
            if number == 3:
                rules |= dict(fields(value))
        compiled, self.prefix, self.squeeze, self.mark = (rules[k] for k in (2, 3, 4, 5))
        size = int.from_bytes(compiled[:4], "little")
        self.trie, self.written = np.frombuffer(compiled[4:4 + size], "<u4").tolist(), compiled[4 + size:]
        first = bytes(c for c in range(256) if self.trie and self._step(self._children(0), c) is not None)
        #: bytes at which a rewritten sequence can start
        self.starts = re.compile(b"[" + re.escape(first) + b"]") if first else None

    def _children(self, node: int) -> int:
        entry = self.trie[node]
        return node ^ (entry >> 10) << ((entry & 512) >> 6)

    def _step(self, children: int, byte: int) -> int | None:
        node = children ^ byte
        return node if node < len(self.trie) and self.trie[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the longest mapped sequence that starts at ``at``; length 0 if there is none."""
        children, found = self._children(0), (0, 0)
        for length, byte in enumerate(text[at:at + 256], 1):
            node = self._step(children, byte)
            if node is None:
                break
            children = self._children(node)
            if self.trie[node] >> 8 & 1:
                found = length, self.trie[children] & 0x7FFFFFFF
        return found[0], self.written[found[1]:self.written.index(0, found[1])] if found[0] else b""

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten text, and for each of its bytes the place in ``text`` that it came from."""
        parts, source, done = [], [], 0
        for start in self.starts.finditer(text) if self.starts else ():
            at = start.start()
            length, new = self.longest(text, at) if at >= done else (0, b"")
            if length:
                parts += [text[done:at], new]
                source += [np.arange(done, at), np.full(len(new), at)]
                done = at + length
        written, source = b"".join([*parts, text[done:]]), np.concatenate([*source, np.arange(done, len(text))])
        blank = np.frombuffer(written, np.uint8) == 32
        if self.squeeze:
            kept = ~(blank & np.append(True, blank[:-1])[:len(blank)])
            written, source, blank = np.frombuffer(written, np.uint8)[kept].tobytes(), source[kept], blank[kept]
        if not text or self.squeeze and not written:
            return b"", source
        space = MARK if self.mark else b" "
        if self.mark:
            written, source = written.replace(b" ", MARK), np.repeat(source, np.where(blank, len(MARK), 1))
        if self.prefix:
            written, source = space + written, np.append(np.full(len(space), source[0] if len(source) else 0), source)
        while self.squeeze and written.endswith(space):
            written = written[:-len(space)]
        return written, source[:len(written)]


class PieceEncoder:
    """Piece ids of texts, and the byte of the text at which each piece ends."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.characters = CharacterMap(model)
        self.model = SentencePieceProcessor(model_proto=model + AS_WRITTEN)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        #: whether a text may be cut at single spaces
        self.within_words = bool(self.characters.prefix and self.characters.mark) and all(SPACE not in p.lstrip(SPACE) for p in pieces)
        self.sizes = np.array([1 if self.model.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])

    def text(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and ends of a whole text."""
        original = text.encode()
        written, source = self.characters.normalise(original)
        ids = np.array(self.model.encode(written.decode()), np.int64)
        sizes = self.sizes[ids]
        if (ids == self.model.unk_id()).any():
            sizes = np.array([1 if self.model.is_byte(i) else len(p.encode()) for i, p in zip(ids.tolist(), self.model.encode(written.decode(), out_type=str))])
        return ids, np.append(source, len(original))[np.cumsum(sizes)] if len(source) == len(written) and len(ids) else ids

    def __call__(self, words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Number of pieces of each word, and the ids and ends of all words, which stand behind a space or start a text."""
        found = [self._block(words[k:k + 2000]) for k in range(0, len(words), 2000)]
        return np.concatenate([f[0] for f in found]), [np.concatenate([f[k] for f in found]) for k in (1, 2)]

    def _block(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, ids = flat(self.model.encode([w and SPACE + w for w in words], num_threads=1))
        if (ids == self.model.unk_id()).any() or self.characters.starts and self.characters.starts.search("".join(words).encode()):
            both = [self.text(w) for w in words]
            return flat([b[0].tolist() for b in both]) + (flat([b[1].tolist() for b in both])[1],)
        # nothing is rewritten but the space before each word, which has no bytes in the word
        ends = np.cumsum(self.sizes[ids])
        before = np.append(0, ends)[np.cumsum(counts) - counts]
        return counts, ids, ends - np.repeat(before, counts) - len(MARK)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids array<int>, ends array<int>) of every whole text, without begin or end ids.

    ``ends`` are byte offsets into the text's UTF-8. A null or empty text has no ids. Repeated rows each get a row;
    other columns are ignored; an empty table gives an empty result. The model is a BPE model. If its pieces never reach
    over a space into the next word, a word is encoded once and looked up after that; texts with runs of blanks, or with
    the character that stands for a space in pieces, are encoded whole.
    """
    model_bytes = _model_bytes(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_bytes.value)
        table = WordTable(encoder, 2)
        for batch in batches:
            for part in text_slices(batch):
                texts = filled(part.column("text"))
                cut, n_words, words = cut_words(texts, SPACE)
                if not encoder.within_words:
                    cut[:] = False
                    found = iter(())
                else:
                    counts, (ids, ends) = table.lookup(words)
                    size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
                    begin = np.cumsum(size + 1) - size - 1
                    first = np.cumsum(n_words) - n_words
                    begin -= np.repeat(begin[first], n_words) if len(first) else 0
                    found = zip(per_text(ids, counts, n_words), per_text(ends + np.repeat(begin, counts), counts, n_words))
                both = [next(found) if c else encoder.text(t.as_py()) for c, t in zip(cut, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(_lists([b[k] for b in both]) for k in (0, 1))], ["doc_id", "ids", "ends"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, ends array<int>")


def _lists(rows: list) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(r) for r in rows])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.asarray(r, np.int32) for r in rows])))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``encoded`` with the text that their ids decode to, in column ``decoded``."""
    model_bytes = _model_bytes(encoded.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_proto=model_bytes.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = [model.decode(ids.values.to_pylist()) if ids.is_valid and len(ids) else "" for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*kept.dtypes, ("decoded", "string")])
    return kept.mapInArrow(run, schema)


def encoded_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents' piece ids and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return decode_pieces(encoded, path).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("bytes_covered"))
