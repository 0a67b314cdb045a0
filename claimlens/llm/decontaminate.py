"""Exact benchmark passages in training documents, found through a positional inverted index.

Test items are cut into windows of consecutive words.  Every window is looked
up by its two rarest words: their postings (document, position), shifted by
the word's place in the window, must meet at one start.  Only words that are
someone's rarest are indexed.  Starts that meet are then checked word by word
against the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import join_narrow, map_batches, stored
from claimlens.llm.words import ALPHANUMERIC, column_words, shingles

#: Which words matter is sent to executors as a bitmap of this many slots, whatever the number of items.
SLOTS = 1 << 22
ANCHORS = 2


def _item_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, keys, terms = [], [], []
            for part in column_words(batch.column(1), ALPHANUMERIC, lower=True):
                for i, (lo, hi) in enumerate(zip(part.bounds[:-1], part.bounds[1:]), part.first):
                    words = part.hashes[lo:hi]
                    for at, key in enumerate(shingles(words, size).view(np.int64).tolist()):
                        items.append(batch.column(0)[i].as_py())
                        keys.append(key)
                        terms.append(words[at:at + size].view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(keys, pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                names=["item_id", "window", "terms"])
    return run


def _bitmap(terms: DataFrame):
    """Broadcast slots of the given term hashes; other terms in the same slots are sorted out by a join."""
    slots = terms.select(F.expr(f"cast(term & {SLOTS - 1} as int)").alias("slot")).distinct().toPandas()["slot"]
    marks = np.zeros(SLOTS, dtype=bool)
    marks[slots.to_numpy(np.int64)] = True
    return terms.sparkSession.sparkContext.broadcast(np.packbits(marks))


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return marks[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)]


def _term_counts(docs: DataFrame, wanted) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(wanted.value).view(bool)
        for batch in batches:
            for part in column_words(batch.column(1), ALPHANUMERIC, lower=True):
                terms, n = np.unique(part.hashes[_marked(marks, part.hashes)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n.astype(np.int64))],
                                                 names=["term", "n"])
    return map_batches(docs, run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position) of the given terms (hashes) in all documents (doc_id, text)."""
    wanted = _bitmap(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(wanted.value).view(bool)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in column_words(batch.column(1), ALPHANUMERIC, lower=True):
                at = np.flatnonzero(_marked(marks, part.hashes))
                row = np.searchsorted(part.bounds, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.hashes[at].view(np.int64)), pa.array(ids[part.first + row].astype(np.int64)),
                     pa.array((at - part.bounds[row]).astype(np.int32))], names=["term", "doc_id", "position"])

    found = map_batches(docs, run, "term long, doc_id long, position int")
    return stored(found, "postings")


def _check(size: int):
    """Confirm the starts that met, and count the words that confirmed windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, hit, confirmed = [], [], []
            for part in column_words(batch.column(1), ALPHANUMERIC, lower=True):
                for i, (lo, hi) in enumerate(zip(part.bounds[:-1], part.bounds[1:]), part.first):
                    words = part.hashes[lo:hi]
                    covered, keys = np.zeros(len(words) + 1, dtype=np.int64), set()
                    for c in batch.column(2)[i].as_py() or []:
                        start, length = c["start"], c["length"]
                        run_of = words[start:start + length]
                        if len(run_of) == length and int(shingles(run_of, size).view(np.int64)[0]) == c["window"]:
                            covered[start] += 1
                            covered[start + length] -= 1
                            keys.add(c["window"])
                    total.append(len(words))
                    hit.append(int((np.cumsum(covered[:-1]) > 0).sum()))
                    confirmed.append(sorted(keys))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(hit, pa.int64()),
                 pa.array(confirmed, pa.list_(pa.int64()))], names=["doc_id", "n_words", "n_hit", "windows"])
    return run


def contaminated_documents(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Which words of each document lie in a passage of a test item.

    Words are runs of digits, ASCII letters (case-folded) and non-ASCII
    characters.  A window is ``size`` consecutive words of an item's text, or
    the whole item if it has fewer; items and documents without words (null or
    empty texts) have none.  Returns per document: doc_id, n_words, n_hit
    (words inside any occurrence of a window), n_items and item_ids (items with
    occurring windows; those without an id hit words but are not listed).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    item_windows = stored(map_batches(
        items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")),
        _item_windows(size), "item_id string, window long, terms array<long>"), "item-windows")
    places = item_windows.dropDuplicates(["window"]).select(
        "window", F.size("terms").alias("length"), F.posexplode("terms").alias("place", "term"))
    counts = stored(_term_counts(texts, _bitmap(places.select("term"))), "term-counts")
    # A window with a word that no document has cannot occur.
    ranked = (places.join(counts, "term", "left")
              .withColumn("rarest", F.min(F.coalesce("n", F.lit(0))).over(Window.partitionBy("window")))
              .where("rarest > 0")
              .withColumn("order", F.row_number().over(Window.partitionBy("window").orderBy("n", "place")))
              .where(F.col("order") <= ANCHORS))
    anchors = stored(ranked.select("term", "window", "length", "place", "order"), "anchors")
    postings = positional_index(texts, anchors.select("term"))
    meets = (postings.join(anchors, "term")
             .withColumn("start", F.col("position") - F.col("place")).where("start >= 0")
             .groupBy("doc_id", "window", "start", "length")
             # Rows repeated under one doc_id have each posting several times.
             .agg(F.bit_count(F.bit_or(F.expr("shiftleft(1, order)"))).alias("n"))
             .where(F.col("n") == F.least(F.lit(ANCHORS), "length")))
    starts = stored(meets.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "window")).alias("starts")),
                    "phrase-starts")
    checked = stored(map_batches(
        join_narrow(texts, starts, "doc_id", "left", items="starts").select("doc_id", "text", "starts"),
        _check(size), "doc_id long, n_words long, n_hit long, windows array<long>"), "checked-documents")
    found = (checked.select("doc_id", F.explode("windows").alias("window"))
             .join(item_windows.where("item_id is not null").select("window", "item_id").distinct(), "window")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return checked.join(found, "doc_id", "left").select(
        "doc_id", "n_words", "n_hit", F.size(item_ids).cast("long").alias("n_items"), item_ids.alias("item_ids"))
