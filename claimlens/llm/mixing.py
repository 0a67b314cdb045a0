"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (equal
weights) and 1 (as they are) and normalised.  The exponent is bisected until
the mix is as even as wanted, but no source is repeated beyond a limit.  The
weights are then realised with whole passes over each source and a last part
pass over a random order of document blocks, up to the source's token budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import stored

BLOCK_DOCUMENTS = 1_000
#: Sections that one aggregation tries at once; each pass gains a factor of this in precision.
SECTIONS = 64
PASSES = 4


def _exponent(sources: DataFrame, evenness: float, max_repeats: float) -> float:
    """The least exponent whose repeats stay in the limit, or more if the mix would be more even than wanted.

    Entropy and repeats both fall as the exponent grows, so either target is
    met at one point; several sections are tried per pass over the sources.
    """
    count = sources.count()
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        steps = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        tried = (sources.select("share", F.explode(F.array(*map(F.lit, steps))).alias("a"))
                 .select("a", "share", F.pow("share", F.col("a")).alias("p"))
                 .groupBy("a").agg(F.sum("p").alias("z"), F.sum(F.col("p") * F.log("p")).alias("plogp"),
                                   F.max(F.col("p") / F.col("share")).alias("most"),
                                   F.min(F.col("p") / F.col("share")).alias("least")).collect())
        fits = [r["a"] for r in tried
                if r["most"] / r["least"] <= max_repeats
                and math.log(r["z"]) - r["plogp"] / r["z"] <= max(evenness * math.log(count), 0.0) + 1e-12]
        high = min(fits, default=1.0)
        low = max((s for s in steps if s < high), default=high)
    return high


def source_weights(counted: DataFrame, evenness: float, max_repeats: float) -> DataFrame:
    """(source_key, documents, tokens, weight, passes) from (source_key, tokens) per document.

    ``passes`` is how often a source is gone through.  The scarcest weight gets
    exactly one pass, so that no document is lost.
    """
    totals = stored(counted.groupBy("source_key").agg(F.count(F.lit(1)).alias("documents"), F.sum("tokens").alias("tokens")),
                    "source-totals")
    everything = totals.agg(F.sum("tokens")).first()[0] or 0
    filled = totals.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(max(everything, 1))))
    exponent = _exponent(filled, evenness, max_repeats)
    raised = filled.withColumn("raised", F.pow("share", F.lit(exponent)))
    scale = raised.agg(F.sum("raised").alias("z"), F.min(F.col("raised") / F.col("share")).alias("least")).first()
    weighted = raised.select("source_key", (F.col("raised") / F.lit(scale["z"] or 1.0)).alias("weight"),
                             (F.col("raised") / F.col("share") / F.lit(scale["least"] or 1.0)).alias("passes"))
    # A source without any token takes part once, with no weight.
    return stored(totals.join(weighted, "source_key", "left").select(
        "source_key", "documents", "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.coalesce("passes", F.lit(1.0)).alias("passes")), "source-weights")


def mix_sources(docs: DataFrame, evenness: float = 0.98, max_repeats: float = 1.5, seed: int = 17) -> DataFrame:
    """The training order: one row (doc_id, source, tokens, weight, epoch, block, place) per use of a document.

    ``evenness`` is the wanted entropy of the weights, as a part of that of
    equal weights; ``max_repeats`` limits how often a source is gone through.
    Every document is used at least once.  Blocks are to be read in the order
    of ``block`` within an epoch, and documents by ``place`` in their block;
    both orders are new in each epoch.  Documents without source form a source
    of their own; null and empty texts have no tokens and are used once per
    whole pass.  Repeated rows each count.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source_key"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens")), "document-tokens")
    weights = source_weights(counted, evenness, max_repeats)
    blocks = F.ceil(F.col("documents") / BLOCK_DOCUMENTS)
    used = (counted.join(weights.withColumnRenamed("tokens", "source_tokens"), "source_key")
            .withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), blocks))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
            # In floating point, passes that should be whole may come out a little above.
            .withColumn("budget", F.least(F.lit(1.0), F.col("passes") - F.col("epoch")) * F.col("source_tokens"))
            .withColumn("block", F.xxhash64(F.lit(seed), "source_key", "epoch", "part")))
    per_block = used.groupBy("source_key", "epoch", "block").agg(F.sum("tokens").alias("block_tokens"))
    before = Window.partitionBy("source_key", "epoch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.select("source_key", "epoch", "block",
                              F.coalesce(F.sum("block_tokens").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_key", "epoch", "block").orderBy(F.xxhash64("epoch", "doc_id"), "doc_id")
    placed = (used.join(starts, ["source_key", "epoch", "block"])
              .withColumn("place", F.row_number().over(inside))
              .withColumn("upto", F.col("before") + F.sum("tokens").over(
                  inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return placed.where((F.col("passes") - F.col("epoch") >= 1) | (F.col("upto") <= F.col("budget"))).select(
        "doc_id", "source", "tokens", "weight", "epoch", "block", "place")
