"""Connected components of long edge lists, with few rounds."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import map_batches, stored

#: So many links at most are followed in one task; more are contracted by joins, round after round.
TASK_LINKS = 500_000


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, label) of all links of a table, which this one task holds."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(u), root(v)
            parent[max(a, b)] = min(a, b)
    if parent:
        yield pa.RecordBatch.from_arrays([pa.array(parent, pa.int64()), pa.array(map(root, parent), pa.int64())],
                                         names=["node", "label"])


def least_labels(edges: DataFrame, task_links: int | None = None, max_rounds: int | None = None) -> DataFrame:
    """(node, label) for every node of the undirected ``edges`` (src, dst); label is the least node id it reaches.

    Alternating star contraction: every node hands the least of its neighbours
    to its larger neighbours, then to its smaller ones, until each component
    is a star around its least node.  The number of rounds grows with the
    logarithm of the component size; the number of edges never grows.  More than
    ``max_rounds`` rounds raise an error.  Up to ``task_links`` links
    (``TASK_LINKS`` if not given) are followed in one task instead.
    """
    pairs = stored(edges.where("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                   .distinct(), "edges")
    if pairs.count() <= (TASK_LINKS if task_links is None else task_links):
        return stored(map_batches(pairs.coalesce(1), _follow, "node long, label long"), "labels")
    before = None
    for done in itertools.count():
        if done == max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        pairs = stored(small, "stars")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("label")) \
                .unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("label"))).distinct()
