"""Toxic passages by maximum-scoring segment search over token log-odds.

Training finds the tokens (word forms and word beginnings) that mark toxic
documents and gives them log-odds under Dirichlet priors.  Scoring walks once
over the tokens of a text, keeps every maximal-scoring segment, and sets its
score against what the best segment of an equally long clean text reaches by
chance (an extreme-value distribution fitted on clean training documents).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.labelled import held_out, training_texts
from claimlens.llm.storage import map_batches, stored
from claimlens.llm.words import ALPHANUMERIC, column_words

#: The model is fitted on at most this many labelled documents.
TRAINING_DOCUMENTS = 16_000
WORD_HEAD = 5
PRIOR = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    tokens: np.ndarray      # ascending hashes of telling tokens
    odds: np.ndarray        # their log-odds
    step: float             # cost of any other token inside a segment
    scale: float            # decay of chance scores (lambda)
    density: float          # chance segments per token (K)
    slope: float            # logistic curve from calibrated evidence to probability
    intercept: float


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per row: hashes of its words, and of their beginnings."""
    forms = column_words(texts, ALPHANUMERIC, lower=True)
    heads = column_words(texts, ALPHANUMERIC, lower=True, head=WORD_HEAD)
    for form, head in zip(forms, heads):
        for lo, hi in zip(form.bounds[:-1], form.bounds[1:]):
            yield form.hashes[lo:hi], head.hashes[lo:hi]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch: documents and toxic documents with each token."""
    for batch in batches:
        seen, toxic = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for (forms, heads), label in zip(_tokens(batch.column(0)), batch.column(1).to_pylist()):
            own = np.unique(np.concatenate([forms, heads]))
            seen.append(own)
            toxic.append(np.full(len(own), label, dtype=np.int64))
        keys, at = np.unique(np.concatenate(seen), return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(np.bincount(at, minlength=len(keys)).astype(np.int64)),
             pa.array(np.bincount(at, np.concatenate(toxic), len(keys)).astype(np.int64))],
            names=["token", "docs", "toxic"])


def segments(scores: np.ndarray, places: np.ndarray, step: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score), in linear time.

    ``scores`` are the positive token scores at ascending ``places``; every
    other token costs ``step``.
    """
    # first place, last place, total before, total after, nearest earlier segment with a lower total before
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= step * (place - at - 1)
        first, before = place, total
        total += score
        at = place
        # Take in earlier segments as long as that gives a higher-scoring whole.
        while True:
            i = len(found) - 1
            while i >= 0 and found[i][2] >= before:
                i = found[i][4]
            if i < 0 or found[i][3] >= total:
                break
            first, before = found[i][0], found[i][2]
            del found[i:]
        found.append((first, place, before, total, i))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _passages(forms: np.ndarray, heads: np.ndarray, tokens: np.ndarray, odds: np.ndarray,
              step: float) -> list[tuple[int, int, float]]:
    if not len(tokens) or not len(forms):
        return []
    best = np.zeros(len(forms))
    for hashes in (forms, heads):
        at = np.minimum(np.searchsorted(tokens, hashes), len(tokens) - 1)
        best = np.maximum(best, np.where(tokens[at] == hashes, odds[at], 0.0))
    places = np.flatnonzero(best)
    return segments(best[places], places, step)


def _evidence(scores: list[float], words: int, scale: float, density: float) -> float:
    """Sum of the segments' scores above chance for a text of this length."""
    floor = math.log(max(density * words, 1.0))
    return sum(max(0.0, scale * s - floor) for s in scores)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton steps on a lightly regularised one-variable logistic regression."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + np.diag([0.1, 0.01])
        w = w - np.linalg.solve(curve, design.T @ (p - y) + np.array([0.1, 0.01]) * w)
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1), outside the held-out third.

    Half of the chosen documents give the token odds, the other half fit the
    chance distribution and the probability curve.  Without toxic training
    documents every text scores low.
    """
    texts = stored(training_texts(docs, labels, "toxic", TRAINING_DOCUMENTS), "toxicity-training")
    half = F.xxhash64(F.lit(11), "doc_id") % 2 == 0
    learn = texts.where(half).select("text", "label")
    toxic_docs, clean_docs = learn.select(F.coalesce(F.sum("label"), F.lit(0)), F.count_if(F.col("label") == 0)).first()
    if not toxic_docs or not clean_docs:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.01, 1.0, 0.01, 1.0, -3.0)
    counts = stored(map_batches(learn, _count, "token long, docs long, toxic long")
                    .groupBy("token").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
                    .where("docs >= 3"), "toxicity-tokens")
    share = toxic_docs / (toxic_docs + clean_docs)
    clean = F.col("docs") - F.col("toxic")

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    # A token is telling if chance would hardly produce one such among all tokens (likelihood-ratio test).
    surprise = 2 * (part(F.col("toxic"), F.col("docs") * share) + part(clean, F.col("docs") * (1 - share)))
    telling = counts.where((F.col("toxic") > F.col("docs") * share)
                           & (surprise > 2 * math.log(max(2, counts.count())) - 2)).toPandas()
    toxic, other = telling["toxic"].to_numpy(float), (telling["docs"] - telling["toxic"]).to_numpy(float)
    odds = (np.log((toxic + PRIOR) / (toxic_docs - toxic + PRIOR))
            - np.log((other + PRIOR) / (clean_docs - other + PRIOR)))
    tokens = telling["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    tokens, odds = tokens[order], np.maximum(odds[order], 0.1)
    step = 0.01

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, scores = [], []
            for forms, heads in _tokens(batch.column(0)):
                words.append(len(forms))
                scores.append([s for _, _, s in _passages(forms, heads, tokens, odds, step)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(words, pa.int64()), pa.array(scores, pa.list_(pa.float64()))],
                names=["label", "words", "scores"])

    seen = map_batches(texts.where(~half).select("text", "label"), measure,
                       "label int, words long, scores array<double>").toPandas()
    seen = seen[seen["words"] > 0]
    calm = seen[seen["label"] == 0]
    scale, density = 1.0, 0.01
    if len(calm):
        chance = np.array([s for row in calm["scores"] for s in row] or [float(odds.max(initial=1.0))])
        n = float(calm["words"].sum())
        rate = (sum(len(r) for r in calm["scores"]) + 0.5) / n
        # lambda solves E[exp(lambda * score)] = 1 over the tokens of clean texts.
        low, high = 1e-3, 20.0
        for _ in range(60):
            scale = (low + high) / 2
            grown = rate * float(np.exp(np.minimum(scale * chance, 500)).mean()) + (1 - rate) * math.exp(-scale * step)
            low, high = (scale, high) if grown < 1 else (low, scale)
        best = np.array([max(row, default=0.0) for row in calm["scores"]])
        density = len(calm) / float((calm["words"] * np.exp(-scale * best)).sum())
    evidence = np.array([_evidence(list(s), w, scale, density) for s, w in zip(seen["scores"], seen["words"])])
    slope, intercept = _logistic(evidence, seen["label"].to_numpy(float)) if len(seen) else (1.0, -3.0)
    return ToxicityModel(tokens, odds, step, scale, density, max(slope, 1e-3), intercept)


def score_texts(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """One row per document: (doc_id, score, predicted, passages).

    ``passages`` lists every segment that stands out from chance as (first
    word, last word, calibrated score).  A text without words (null, empty)
    has none and gets the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            score, passages = [], []
            for forms, heads in _tokens(batch.column(1)):
                found = _passages(forms, heads, m.tokens, m.odds, m.step)
                floor = math.log(max(m.density * len(forms), 1.0))
                kept = [(a, b, m.scale * s - floor) for a, b, s in found if m.scale * s > floor]
                x = m.slope * _evidence([s for _, _, s in found], len(forms), m.scale, m.density) + m.intercept
                score.append(1 / (1 + math.exp(-max(-30.0, min(30.0, x)))))
                passages.append([{"first_word": a, "last_word": b, "score": s} for a, b, s in kept])
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()), pa.array(passages, kind)],
                names=["doc_id", "score", "passages"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = map_batches(texts, run, "doc_id long, score double, "
                         "passages array<struct<first_word:int,last_word:int,score:double>>")
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")


def document_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Fit on the labels and score every document: (doc_id, held_out, score, predicted, passages)."""
    scored = score_texts(docs, fit(docs, labels), threshold)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "passages")
