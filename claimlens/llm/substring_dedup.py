"""Removal of long word passages that occur more than once, with super-k-mer partitioning.

Every window of words has a minimiser, its least n-gram hash.  Consecutive
windows with the same minimiser form a super-k-mer.  Equal windows have equal
minimisers, so a first narrow count rules out all super-k-mers whose minimiser
occurs once.  The others travel to the bucket of their minimiser, all their
windows packed in one row, and are counted there in sorted order.  Buckets of
frequent minimisers are salted; what a salted part saw once is counted again
across the parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import by_row, join_narrow, map_batches, stored
from claimlens.llm.words import NON_SPACE, Words, column_words, windows

GRAM = 6
#: Super-k-mers of one minimiser beyond this number are spread over several parts.
PART_ROWS = 5_000


def _super_kmers(part: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, one past the last window, row) of every super-k-mer in a slice."""
    gram = min(GRAM, size)
    least = windows(part.hashes, gram)
    count, reach = len(part.hashes) - size + 1, size - gram + 1
    if count <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none.view(np.uint64), none, none, none
    spot = np.arange(len(least))
    width = 1
    while width < reach:  # the least of 2, 4, 8, ... neighbours, the leftmost of equals
        by = min(width, reach - width)
        right = least[by:] < least[:-by]
        least = np.where(right, least[by:], least[:-by])
        spot = np.where(right, spot[by:], spot[:-by])
        width += by
    lengths = np.diff(part.bounds)
    inside = np.arange(count) + size <= np.repeat(part.bounds[1:], lengths)[:count]
    same = inside[1:] & inside[:-1] & (spot[1:] == spot[:-1])
    first = np.flatnonzero(inside & ~np.concatenate([[False], same]))
    last = np.flatnonzero(inside & ~np.concatenate([same, [False]]))
    return least[first], first, last + 1, np.searchsorted(part.bounds, first, side="right") - 1


def _locate(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in column_words(batch.column(1), NON_SPACE):
                keys, first, _, row = _super_kmers(part, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[part.first + row].astype(np.int64)),
                     pa.array((first - part.bounds[row]).astype(np.int32))], names=["minimiser", "doc_id", "first"])
    return run


def _pack(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            for part in column_words(batch.column(1), NON_SPACE):
                keys, first, past, row = _super_kmers(part, size)
                rows = len(part.bounds) - 1
                lists = wanted.slice(part.first, rows)
                chosen = np.asarray(lists.flatten()) + np.repeat(part.bounds[:-1], np.asarray(lists.value_lengths()))
                keep = np.isin(first, chosen)
                keys, first, past, row = keys[keep], first[keep], past[keep], row[keep]
                prints = windows(part.hashes, size)
                lengths = past - first
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                flat = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], lengths)
                packed = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                                  pa.array(prints[flat].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[part.first + row].astype(np.int64)),
                     pa.array((first - part.bounds[row]).astype(np.int32)), packed],
                    names=["minimiser", "doc_id", "first", "windows"])
    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                runs = runs.as_py()
                if runs:
                    gone = np.zeros(len(words) + 1, dtype=np.int64)
                    for r in runs:
                        gone[r["first"]] += 1
                        gone[r["last"] + size] -= 1
                    words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([t.decode() for t in texts], pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])
    return run


def repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """Runs (doc_id, first, last) of window starts whose word sequence also starts elsewhere."""
    located = stored(map_batches(texts, _locate(size), "minimiser long, doc_id long, first int"), "super-kmers")
    shared = located.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(shared, "shared-minimisers")
    wanted = stored(located.join(shared.select("minimiser"), "minimiser")
                    .groupBy("doc_id").agg(F.collect_list("first").alias("firsts")), "wanted-super-kmers")
    packed = map_batches(join_narrow(texts, wanted, "doc_id", items="firsts").select("doc_id", "text", "firsts"),
                         _pack(size), "minimiser long, doc_id long, first int, windows array<long>")

    # Only minimisers beyond one part need their number of parts: at most total / PART_ROWS of them.
    crowded = shared.where(F.col("n") > PART_ROWS).select(
        "minimiser", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (packed.join(crowded, "minimiser", "left").withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("doc_id", "first"), F.col("parts")).cast("int"))
             .repartition("minimiser", "part")
             .select("minimiser", "part", "parts", "doc_id", "first", F.posexplode("windows").alias("at", "window")))
    bucket = Window.partitionBy("minimiser", "part", "window")
    counted = dealt.select("minimiser", "part", "parts", "window", "doc_id", (F.col("first") + F.col("at")).alias("start"),
                           F.count(F.lit(1)).over(bucket).alias("copies"))
    counted = stored(counted.where("copies > 1 or parts > 1"), "window-counts")
    spread = counted.where("parts > 1")
    across = (spread.groupBy("minimiser", "window").agg(F.min("part").alias("a"), F.max("part").alias("b"))
              .where("a < b").select("minimiser", "window"))
    starts = counted.where("copies > 1").select("doc_id", "start").unionByName(
        spread.where("copies = 1").join(across, ["minimiser", "window"]).select("doc_id", "start"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("start"))
    return (starts.withColumn("island", F.col("start") - place).groupBy("doc_id", "island")
            .agg(F.min("start").alias("first"), F.max("start").alias("last")).drop("island"))


def without_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """One row per document: (doc_id, n_words, n_removed, kept).

    A word goes if it lies in a window of ``size`` words whose sequence also
    starts anywhere else, in this document or another; every copy goes.
    Windows are judged on the given texts, not on what is left.  ``kept`` holds
    the other words joined by one space.  Words are parted by white space and
    compared as they are; null and empty texts have none.  Rows with a null or
    repeated doc_id count as documents of their own.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return by_row(texts, lambda rows: _without_repeated(rows, size))


def _without_repeated(texts: DataFrame, size: int) -> DataFrame:
    runs = stored(repeated_windows(texts, size).groupBy("doc_id")
                  .agg(F.collect_list(F.struct("first", "last")).alias("runs")), "repeated-runs")
    return map_batches(join_narrow(texts, runs, "doc_id", "left", items="runs").select("doc_id", "text", "runs"),
                       _cut(size), "doc_id long, n_words long, n_removed long, kept string")
