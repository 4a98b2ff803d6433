"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Only documents are labelled. Words and word beginnings that stand in toxic documents far more often than chance allows
label the tokens there; the field then learns how far each kind of evidence, and its neighbours, can be trusted.
Forward-backward sums give every token's probability of being toxic. Their expected number makes the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm.texts import filled, text_slices
from scanlake.session import cut_lineage

STEPS = 64  # tokens in one chain; longer texts are several chains
PREFIXES = (4, 5)
KINDS = 2 ** (1 + len(PREFIXES))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


@dataclass
class ToxicityModel:
    evidence: tuple[frozenset, ...]  # toxic words, then toxic word beginnings by length
    emission: np.ndarray  # log weight of each kind of evidence for a toxic token
    transition: np.ndarray  # log weights from one token's label to the next one's
    slope: float = 0.0
    offset: float = -30.0

    def kinds(self, words: list[str]) -> np.ndarray:
        """Which evidence each word carries, as bits."""
        whole, *parts = self.evidence
        return np.fromiter(((w in whole) | sum((w[:n] in part) << k for k, (n, part) in enumerate(zip(PREFIXES, parts), 1))
                            for w in words), np.int8, len(words))

    def score(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * np.log1p(expected), -30, 30)))


def marginals(kinds: np.ndarray, sizes: np.ndarray, emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, ...]:
    """For chains of ``sizes`` tokens: log partition, and each token's label and label-pair probabilities."""
    n, steps = kinds.shape
    there = np.arange(steps) < sizes[:, None]
    local = np.stack([np.ones((n, steps)), np.exp(emission)[kinds]], axis=2)
    move, forward, scale = np.exp(transition), np.empty((n, steps, 2)), np.ones((n, steps))
    for t in range(steps):
        a = local[:, t] * (forward[:, t - 1] @ move if t else 1.0)
        scale[:, t] = np.where(there[:, t], a.sum(axis=1), 1.0)
        forward[:, t] = np.where(there[:, t, None], a / a.sum(axis=1, keepdims=True), forward[:, t - 1] if t else a)
    backward, pairs = np.ones((n, steps, 2)), np.zeros((2, 2))
    per_chain = np.zeros((n, 2, 2))
    for t in range(steps - 2, -1, -1):
        ahead = local[:, t + 1] * backward[:, t + 1] / scale[:, t + 1, None]
        step = forward[:, t, :, None] * move * ahead[:, None, :]
        per_chain += np.where(there[:, t + 1, None, None], step, 0.0)
        backward[:, t] = np.where(there[:, t + 1, None], ahead @ move.T, 1.0)
    toxic = np.where(there, forward[:, :, 1] * backward[:, :, 1], 0.0)
    return np.log(scale).sum(axis=1), toxic, per_chain


def fit_chain(kinds: np.ndarray, sizes: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 150,
              ridge: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Emission and transition weights that make the labels of the given chains likeliest."""
    there = np.arange(kinds.shape[1]) < sizes[:, None]
    total = (weights * sizes).sum()
    w = weights[:, None] * there
    seen = np.bincount(kinds.ravel(), (w * labels).ravel(), KINDS)
    both = there[:, 1:] * weights[:, None]
    moved = np.array([[(both * (labels[:, :-1] == a) * (labels[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    x, speed, size = np.zeros(KINDS + 4), np.zeros(KINDS + 4), np.ones(KINDS + 4) * 1e-8
    for _ in range(rounds):
        _, toxic, pairs = marginals(kinds, sizes, x[:KINDS], x[KINDS:].reshape(2, 2))
        slope = np.append(seen - np.bincount(kinds.ravel(), (weights[:, None] * toxic).ravel(), KINDS),
                          (moved - np.tensordot(weights, pairs, 1)).ravel()) / total - ridge * x / 100
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        x = x + 0.2 * speed / np.sqrt(size + 1e-12)
    return x[:KINDS], x[KINDS:].reshape(2, 2)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number of tokens of each text, and all tokens; those between adjoining marks are empty."""
    tokens = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]", " "), " ")
    return pc.list_value_length(tokens).to_numpy(zero_copy_only=False).astype(np.int64), tokens.flatten()


def _chains(model: ToxicityModel, texts: pa.Array):
    """Chains of all texts: the text, place of each token among all, evidence kinds and length of each chain."""
    counts, tokens = _tokens(texts)
    coded = tokens.dictionary_encode()
    kinds = model.kinds(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
    at = np.flatnonzero(pc.not_equal(tokens, "").to_numpy(zero_copy_only=False))
    text = np.repeat(np.arange(len(counts)), counts)[at]
    within = np.arange(len(at)) - np.searchsorted(text, text)
    begins = np.flatnonzero(within % STEPS == 0)
    sizes = np.diff(np.append(begins, len(at)))
    padded = np.minimum(begins[:, None] + np.arange(STEPS), max(len(at) - 1, 0))
    there = np.arange(STEPS) < sizes[:, None]
    return counts, tokens, text[begins], at, padded, np.where(there, kinds[at][padded], 0) if len(at) else np.zeros((0, STEPS), np.int8), sizes


def _expected(model: ToxicityModel, texts: pa.Array, with_spans: bool = True) -> tuple[np.ndarray, list]:
    """Expected number of toxic tokens with evidence in each text, and the spans (code points) of its toxic tokens."""
    counts, tokens, text, at, padded, kinds, sizes = _chains(model, texts)
    found = np.flatnonzero(kinds.any(axis=1))
    expected = np.zeros(len(sizes))
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    if len(found):
        toxic = marginals(kinds[found], sizes[found], model.emission, model.transition)[1] * (kinds[found] > 0)
        expected[found] = toxic.sum(axis=1)
        if with_spans:
            length = pc.utf8_length(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(length + 1) - 1
            base = np.append(0, ends + 1)[np.cumsum(counts) - counts]
            chain, step = np.nonzero(toxic > 0.5)
            for k, token in zip(text[found[chain]].tolist(), at[padded[found[chain], step]].tolist()):
                spans[k].append({"begin": int(ends[token] - length[token] - base[k]), "end": int(ends[token] - base[k])})
    return np.bincount(text, expected, len(texts)), spans


def toxicity(model: ToxicityModel):
    """A column function: text to (score, spans), spans being (begin, end) code points of toxic tokens."""
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf("struct<score:double,spans:array<struct<begin:int,end:int>>>")
    def score(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices(pa.RecordBatch.from_arrays([filled(texts)], ["text"])):
            expected, spans = _expected(model, part.column("text"))
            rows += [{"score": s, "spans": x} for s, x in zip(model.score(expected).tolist(), spans)]
        return pa.array(rows, kind)

    return score


def _has_evidence(evidence: tuple[frozenset, ...]):
    """A column function: whether any word of a text is evidence."""
    model = ToxicityModel(evidence, np.zeros(KINDS), np.zeros((2, 2)))

    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        counts, tokens = _tokens(filled(texts))
        coded = tokens.dictionary_encode()
        hit = model.kinds(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)] > 0
        return pa.array(np.bincount(np.repeat(np.arange(len(counts)), counts), hit, len(counts)) > 0)

    return found


def toxic_evidence(sample: DataFrame, most: int = 20_000) -> tuple[frozenset, ...]:
    """Toxic words of any length, and the beginnings of the longer ones.

    Words too short to have a beginning are judged by the documents without longer evidence: "you" often stands beside
    an insult, but only a short insult makes a document toxic alone.
    """
    whole, *parts = _surprising(sample, f"length(word) >= {PREFIXES[0]}", most)
    rest = sample.where(~_has_evidence((whole, *parts))(F.col("text")))
    short = _surprising(rest, f"length(word) between 1 and {PREFIXES[0] - 1}", most)[0]
    return whole | short, *parts


def _surprising(sample: DataFrame, candidates: str, most: int) -> tuple[frozenset, ...]:
    """Words and word beginnings found in toxic documents more often than chance allows among so many candidates.

    What counts is how many different words stand before them, not how many documents hold them: copies of one
    document repeat its rare words, but always in the same place.
    """
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < rows:
        return tuple(frozenset() for _ in range(1 + len(PREFIXES)))
    words = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "), " ")
    pairs = F.arrays_zip(F.concat(F.array(F.lit("")), words).alias("before"), words.alias("word"))
    parts = F.array(*[F.struct(F.lit(n).alias("size"), F.substring("word", 1, n or 2 ** 30).alias("part")) for n in (0, *PREFIXES)])
    seen = (sample.select("toxic", F.inline(pairs)).where(candidates).distinct()
            .select("toxic", F.inline(parts))
            .groupBy("size", "part").agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).where("t > 1"))
    share = toxic / rows
    term = lambda k, p: F.when(k > 0, k * F.log(k / (F.col("n") * p))).otherwise(0.0)
    surprise = term(F.col("t"), share) + term(F.col("n") - F.col("t"), 1 - share)
    found = seen.where((F.col("t") > 0.8 * F.col("n")) & (surprise > 14)).orderBy(F.desc(surprise), "size", "part").limit(most).collect()
    return tuple(frozenset(r["part"] for r in found if r["size"] == n) for n in (0, *PREFIXES))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_chains: int = 4_000) -> ToxicityModel:
    """Learn from at most ``most_rows`` labelled documents outside the held-out fifth, drawn by a hash of their ids.

    The chain weights come from ``most_chains`` chains of these. Without labels of both kinds nothing is toxic.
    """
    drawn = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
             .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = cut_lineage(texts.join(F.broadcast(drawn), "doc_id"))
    model = ToxicityModel(toxic_evidence(sample), np.full(KINDS, -30.0), np.zeros((2, 2)))
    if not any(model.evidence):
        return model

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                *_, text, _, _, kinds, sizes = _chains(model, part.column("text"))
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)[text]
                yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in kinds], pa.binary()), pa.array(sizes, pa.int32()),
                                                  pa.array(toxic, pa.int32())], ["kinds", "size", "toxic"])

    grouped = sample.mapInArrow(chains, "kinds binary, size int, toxic int").groupBy("kinds", "size", "toxic").count()
    rows = grouped.orderBy(F.desc("count"), F.xxhash64("kinds", "size", "toxic")).limit(most_chains).collect()
    kinds = np.array([np.frombuffer(r["kinds"], np.int8) for r in rows])
    labelled = (kinds > 0) & np.array([r["toxic"] == 1 for r in rows])[:, None]
    model.emission, model.transition = fit_chain(kinds, np.array([r["size"] for r in rows]), labelled, np.array([float(r["count"]) for r in rows]))

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array(_expected(model, part.column("text"), False)[0]), part.column("toxic")], ["expected", "toxic"])

    found = sample.mapInArrow(expected, "expected double, toxic int").toPandas()
    model.offset, model.slope = _fit_logistic(np.log1p(found["expected"].to_numpy()), found["toxic"].to_numpy())
    return model


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Intercept and slope by Newton steps."""
    design, w = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), design.T @ (y - p) - ridge * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, **limits: int) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted and the spans of toxic tokens.

    A null text counts as empty and has the score of a text without evidence. Repeated rows each get a row; columns
    other than doc_id and text are ignored; an empty table gives an empty result.
    """
    score = toxicity(fit_toxicity(docs, labels, **limits))
    return (docs.select("doc_id", score(F.col("text").cast("string")).alias("found"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.score").alias("score"),
                    (F.col("found.score") >= 0.5).cast("int").alias("predicted"), F.col("found.spans").alias("spans")))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, and show where."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
