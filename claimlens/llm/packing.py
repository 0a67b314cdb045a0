"""Documents packed in their order into token sequences of a fixed length, with the cheapest cuts.

The documents of a task form one stream of token ids.  Dynamic programming
chooses where to cut it: a cut after a document is free, one after a sentence
or inside a sentence costs a penalty, and so does every token of padding.  The
best predecessor of a cut is the least value within one sequence length, which
a monotone queue gives in constant time.
"""

from __future__ import annotations

import itertools
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.storage import map_batches

#: Text per task at least, so that the unfilled last sequence of a task hardly counts.
TASK_BYTES = 16 << 20
#: Tokens that are cut in one go, and distinct words that a worker remembers.
BLOCK_TOKENS = 500_000
CACHED_WORDS = 1_000_000
SLICE_BYTES = 8 << 20
#: Inside a long sentence the stream may be cut after so many tokens each.
STRIDE = 64

_SENTENCE_END = re.compile(r"[.!?][\"')\]]*(</w>)?$")


def cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Ends of consecutive windows over a stream, with the least padding plus cut costs.

    ``places`` holds the ascending positions where a cut may be made, 0 first
    and the end of the stream last, none more than ``size`` apart.  A window
    costs its padding up to ``size`` and the cost of the cut at its end.
    """
    at, extra = places.tolist(), costs.tolist()
    best, origin = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # (cost so far plus position, index), values ascending
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][1]] < here - size:
            queue.popleft()
        value, origin[i] = queue[0]
        best[i] = value + size - here + extra[i]
        value = best[i] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    ends, i = [], len(at) - 1
    while i:
        ends.append(at[i])
        i = origin[i]
    return ends[::-1]


class WordEncoder:
    """Token ids of texts, where every distinct word is encoded once.

    Vocabularies that drop white space give the same ids for a text as for its
    words one after the other, also when punctuation is parted from letters;
    this holds for those that ignore case.  Others, and texts that spell out a special token, are encoded whole.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.by_words = self._ids(["Two WORDS, é."])[0] == sum(self._ids(["two", "words", ",", "é", "."]), [])
        self.sentence_ends = np.array([i for t, i in self.tokenizer.get_vocab().items() if _SENTENCE_END.search(t)])
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.flat, self.starts = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Places of the words in the store, after encoding those that are new."""
        if len(self.number) > CACHED_WORDS:
            self._forget()
        new = [w for w in words if w not in self.number]
        if new:
            new = list(dict.fromkeys(new))
            ids = self._ids(new)
            self.number.update(zip(new, itertools.count(len(self.number))))
            ends = self.starts[-1] + np.cumsum([len(i) for i in ids])
            self.starts = np.concatenate([self.starts, ends])
            self.flat = np.concatenate([self.flat, np.fromiter(itertools.chain.from_iterable(ids), dtype=np.uint32)])
        return np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; a null has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_words:
            return [np.array(i, dtype=np.uint32) for i in self._ids(texts.to_pylist())]
        parted = pc.replace_substring_regex(texts, r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])", r"\1 \2")
        parted = pc.split_pattern(pc.replace_substring_regex(parted, r"[\t\n\r]+", " "), " ")
        words = parted.flatten().dictionary_encode()
        # Case does not matter to such a vocabulary; beyond ASCII, folding it is left to the tokenizer.
        folded = pc.if_else(pc.string_is_ascii(words.dictionary), pc.ascii_lower(words.dictionary), words.dictionary)
        numbers = self._numbers(folded.to_pylist())
        store = pa.LargeListArray.from_arrays(self.starts, self.flat)
        ids = store.take(pa.array(numbers)).take(words.indices)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parted).to_numpy())])
        found = np.split(ids.flatten().to_numpy(), np.asarray(ids.offsets)[ends[1:-1]]) if len(texts) else []
        if self.special:
            for i in np.flatnonzero(pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)):
                found[i] = np.array(self._ids([texts[int(i)].as_py()])[0], dtype=np.uint32)
        return found


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return WordEncoder(model)


class _Stream:
    """Tokens of documents that wait for their cuts."""

    def __init__(self, encoder: WordEncoder, size: int, sentence_cost: int, word_cost: int):
        self.encoder, self.size, self.sentence_cost, self.word_cost = encoder, size, sentence_cost, word_cost
        self.docs: list[tuple] = []  # (doc_id, tokens of the document, those already packed)
        self.parts: list[np.ndarray] = []
        self.waiting = self.sequences = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids), 0))
        self.parts.append(ids)
        self.waiting += len(ids)

    def pack(self, last: bool, first_sequence: int) -> pa.RecordBatch:
        """Pieces of all full windows; unless it is the ``last`` call, the final window waits for what follows."""
        ids = np.concatenate(self.parts)
        ends = np.cumsum([len(p) for p in self.parts])
        cost = np.full(len(ids) + 1, -1)
        cost[::STRIDE] = self.word_cost
        cost[1:][np.isin(ids, self.encoder.sentence_ends)] = self.sentence_cost
        cost[ends] = cost[0] = 0
        places = np.flatnonzero(cost >= 0)
        windows = np.array([0, *cuts(places, cost[places], self.size)])
        if not last:
            windows = windows[:-1]
        stop = windows[-1]
        bounds = np.union1d(windows, ends[ends < stop])
        starts, lengths = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(windows, starts, side="right") - 1
        begins = np.concatenate([[0], ends[:-1]]) - np.array([d[2] for d in self.docs])
        found = pa.RecordBatch.from_arrays([
            pa.array([self.docs[d][0] for d in doc], pa.int64()), pa.array(starts - begins[doc]), pa.array(lengths),
            pa.array([ids[a:b].tobytes() for a, b in zip(starts, bounds[1:])], pa.binary()),
            pa.array([self.docs[d][1] for d in doc], pa.int64()), pa.array(first_sequence + self.sequences + window),
            pa.array(starts - windows[window])],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequences += len(windows) - 1
        rest = int(np.searchsorted(ends, stop, side="right"))
        kept = [(i, n, int(max(stop - b, done))) for (i, n, done), b in zip(self.docs[rest:], begins[rest:])]
        self.docs, self.parts = kept, [ids[max(stop, e - len(p)):e] for e, p in zip(ends[rest:], self.parts[rest:])]
        self.waiting = len(ids) - int(stop)
        return found


def _pack(model: str, size: int, end_id: int, sentence_cost: int, word_cost: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(_encoder(model), size, sentence_cost, word_cost)
        first = TaskContext.get().partitionId() << 40
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            step = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
            for lo in range(0, batch.num_rows, step):
                rows = batch.slice(lo, step)
                for doc_id, ids in zip(rows.column(0).to_pylist(), stream.encoder.encode(rows.column(1))):
                    stream.add(doc_id, np.concatenate([ids, end]))
                    if stream.waiting >= BLOCK_TOKENS:
                        yield stream.pack(False, first)
        if stream.waiting:
            yield stream.pack(True, first)
    return run


def pack_documents(docs: DataFrame, model_path: str, size: int = 2048, end_id: int = 1, sentence_cost: int = 16,
                   word_cost: int = 64) -> DataFrame:
    """One row per piece of a document: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    A document is the ids of its text by the tokenizer file ``model_path``,
    then ``end_id``.  A piece holds ``length`` of them from ``start`` on, as
    little-endian 32-bit numbers, and lies at ``offset`` in its sequence of at
    most ``size`` tokens.  ``sentence_cost`` and ``word_cost`` say how many
    tokens of padding a cut after a sentence, or inside one, is worth.

    Documents stay in the order in which tasks read them.  Null and empty
    texts are just the end id; null and repeated doc_ids are rows like any
    other; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return map_batches(texts.coalesce(1 + total // TASK_BYTES),
                       _pack(Path(model_path).read_text(encoding="utf-8"), size, end_id, sentence_cost, word_cost),
                       "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
