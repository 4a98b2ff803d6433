"""Piece encoding against the library itself, on random texts and with character maps made up for the tests."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from scanlake.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces

BITS = ["load", "▁", " ", "  ", "½", "é", "é", " ", "\n", "\t", "a", "The", "ing", "🙂", "ﬁ", "漢字", "．", "x" * 30, "\x00", "▁▁", "ing▁the", "0", "!?"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def varint(n):
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def compiled_map(rules):
    """A double-array trie whose nodes each get 256 entries of their own, and the replacements behind it."""
    written, places = b"", {}
    for new in rules.values():
        places[new] = len(written)
        written += new + b"\0"
    prefixes = sorted({key[:k] for key in rules for k in range(len(key) + 1)}, key=len)
    base = {p: 256 * (k + 1) for k, p in enumerate(prefixes)}
    trie = [0] * (256 * (len(prefixes) + 1))
    offset = lambda node, prefix: (node ^ base[prefix]) << 10 if node ^ base[prefix] < 1 << 21 else None
    trie[0] = offset(0, b"")
    for p in prefixes[1:]:
        node = base[p[:-1]] ^ p[-1]
        trie[node] = offset(node, p) | (p in rules) << 8 | p[-1]
        if p in rules:
            trie[base[p]] = places[rules[p]] | 1 << 31
    blob = np.array(trie, "<u4").tobytes()
    return len(blob).to_bytes(4, "little") + blob + written


RULES = {"½": "1/2", "é": "E", "é": "é", "e": "e", " ": " ", "\n": " ", "\t": " ", "ﬁ": "fi", "．": ".", "🙂": "", "ab": "ba", "abc": "x y"}


@pytest.mark.parametrize("rules,squeeze,prefix", [({}, 0, 1), (RULES, 1, 1), (RULES, 0, 1), (RULES, 1, 0), ({}, 1, 1)])
def test_random_texts(model, rules, squeeze, prefix):
    if rules or squeeze:
        characters = compiled_map({k.encode(): v.encode() for k, v in rules.items()}) if rules else b""
        settings = b"\x12" + varint(len(characters)) + characters + bytes([0x18, prefix, 0x20, squeeze])
        model = model + b"\x1a" + varint(len(settings)) + settings
    library, encoder, draw = SentencePieceProcessor(model_proto=model), PieceEncoder(model), random.Random(5)
    texts = ["", " ", "▁", "▁ ½", "load ▁ ½ done", "abcab ", *("".join(draw.choices([*BITS, "ab", "c"], k=draw.randrange(1, 9))) for _ in range(4000))]
    for text in texts:
        ids, ends = encoder.text(text)
        assert ids.tolist() == library.encode(text), repr(text)
        assert ends.tolist() == sorted(ends) and (not len(ids) or ends[-1] <= len(text.encode()))


def test_spans_hold_what_the_piece_says(model):
    encoder = PieceEncoder(model)
    text = "Some  plain words, naïve ones and 漢字 too"
    ids, ends = encoder.text(text)
    for i, a, b in zip(ids.tolist(), [0, *ends], ends):
        if not encoder.model.is_byte(i):
            assert text.encode()[a:b].decode() == encoder.model.id_to_piece(i).replace("▁", " ").removeprefix("" if a else " ")


def test_whole_tables(spark, model):
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choices(BITS, k=draw.randrange(1, 4))) for _ in range(draw.randrange(1, 12))) for _ in range(1500)]
    texts = [t.replace("\x00", "") for t in texts] + ["plain words only", None]
    library, path = SentencePieceProcessor(model_proto=model), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in decode_pieces(encode_pieces(docs, path), path).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.decoded == (library.decode(ids) if ids else "")
    assert encode_pieces(docs.limit(0), path).count() == 0
