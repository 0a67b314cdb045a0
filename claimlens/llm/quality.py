"""Text quality by votes of the nearest labelled documents in a latent-semantic space.

A text is described by the pairs of neighbouring character classes (each
punctuation mark is a class of its own; letters, digits and spaces are folded)
and by how much its words repeat.  A singular value decomposition of labelled
texts turns these terms into a few latent dimensions.  Every document is then
compared with all labelled vectors, exactly and in blocks, and takes the
similarity-weighted label of its nearest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.labelled import held_out, training_texts
from claimlens.llm.storage import map_batches
from claimlens.llm.words import NON_SPACE, column_words

#: The labelled vectors that vote: at most this many documents.
TRAINING_DOCUMENTS = 6_000
DIMENSIONS = 48
NEIGHBOURS = 25
BLOCK = 512


def _classes() -> tuple[np.ndarray, int]:
    """Class of each byte: lower, upper, digit, space, line break, control, non-ASCII, or the mark itself."""
    table = np.full(256, 5, dtype=np.int64)
    table[97:123], table[65:91], table[48:58], table[32], table[10], table[128:] = 0, 1, 2, 3, 4, 6
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[marks] = np.arange(7, 7 + len(marks))
    return table, 7 + len(marks)


_CLASS, _COUNT = _classes()
TERMS = _COUNT * _COUNT + 2


def describe(texts: pa.Array) -> np.ndarray:
    """One row of term weights (square roots of term shares) per text."""
    out = np.zeros((len(texts), TERMS), dtype=np.float32)
    for i, text in enumerate(texts):
        data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
        if len(data) > 1:
            kinds = _CLASS[data]
            out[i, :-2] = np.bincount(kinds[:-1] * _COUNT + kinds[1:], minlength=TERMS - 2) / (len(data) - 1)
    for part in column_words(texts, NON_SPACE, lower=True):
        for i, (lo, hi) in enumerate(zip(part.bounds[:-1], part.bounds[1:]), part.first):
            if hi - lo > 1:
                words = part.hashes[lo:hi]
                out[i, -2] = (words[1:] == words[:-1]).mean()
                out[i, -1] = 0.1 * (words[2:] == words[:-2]).mean() if hi - lo > 2 else 0
    return np.sqrt(out)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, BLOCK):
            part = batch.slice(lo, BLOCK)
            rows = describe(part.column(0)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             names=["label", "terms"])


def document_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: (doc_id, held_out, score, predicted); a higher score means good quality is likelier.

    ``labels`` holds (doc_id, quality 0/1); the held-out third is not learned
    from.  Texts without characters resemble nothing and take the mean label.
    Without any training label the score is 0.5.
    """
    sample = map_batches(training_texts(docs, labels, "quality", TRAINING_DOCUMENTS).select("text", "label"),
                         _vectors, "label int, terms binary").collect()
    votes = np.array([r["label"] for r in sample], dtype=np.float32)
    terms = np.array([np.frombuffer(r["terms"], dtype=np.float16) for r in sample], dtype=np.float32)
    terms = terms.reshape(len(sample), TERMS)
    mean = float(votes.mean()) if len(votes) else 0.5
    # Right singular vectors of the labelled term matrix; rare terms count for more.
    weight = 1 / np.sqrt((terms > 0).mean(axis=0) + 0.05) if len(votes) else np.ones(TERMS)
    _, axes = np.linalg.eigh((terms * weight).T @ (terms * weight))
    fold = (weight[:, None] * axes[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((fold, _unit(terms @ fold), votes, mean))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold, known, votes, mean = shared.value
        near = min(NEIGHBOURS, len(votes))
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                part = batch.slice(lo, BLOCK)
                own = describe(part.column(1)) @ fold
                score = np.full(len(own), mean, dtype=np.float64)
                if near:
                    likeness = _unit(own) @ known.T
                    best = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
                    close = np.take_along_axis(likeness, best, axis=1)
                    power = np.exp(20 * (close - close.max(axis=1, keepdims=True)))
                    voted = (power * votes[best]).sum(axis=1) / power.sum(axis=1)
                    score = np.where(np.abs(own).sum(axis=1) > 0, voted, mean)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.clip(score, 0, 1), pa.float64())],
                                                 names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
