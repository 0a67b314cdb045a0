"""Even shards that keep linked documents together, by balanced label propagation.

Documents start spread evenly.  In each round they want to join the shard
where most of their neighbours are.  Groups are admitted whole as far as the
shard's quota has room for them; only a group larger than that is split.  This
goes on while it brings neighbours together.  At the end documents with the fewest neighbours nearby leave
overfull shards for the free places of others, so that sizes differ by one at
most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import stored

#: Shards may exceed their even share by this part while documents still move.
SLACK = 0.05
RANK_ROWS = 5_000


def _unit(*columns) -> Column:
    return F.xxhash64(*columns) / F.lit(2.0 ** 64) + 0.5


def _ranked(rows: DataFrame, count: int, shards: int) -> DataFrame:
    """``rows`` with ``rank`` from 0 within each shard, in the order of ``order`` (0 to 2), without one big sort."""
    bands = max(1, count // shards // RANK_ROWS)
    banded = rows.withColumn("band", F.floor(F.col("order") * bands / 2))
    sizes = banded.groupBy("shard", "band").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "band", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "band").orderBy("order", "node")
    return banded.join(starts, ["shard", "band"]).withColumn("rank", F.col("start") + F.row_number().over(inside) - 1)


def _rooms(flows: dict[tuple[int, int], int], held: dict[int, int], quota: float) -> dict[int, int]:
    """Rows that each wished shard can take, given ``flows`` (from, to) of wishes; rows that leave make room."""
    asked = {s: sum(n for (_, to), n in flows.items() if to == s) for _, s in flows}
    rooms = dict(asked)
    while True:
        leaving = {s: sum(n * rooms[to] // asked[to] for (own, to), n in flows.items() if own == s) for s in asked}
        less = {s: min(rooms[s], max(0, int(quota) - held.get(s, 0) + leaving[s])) for s in asked}
        if less == rooms:
            return rooms
        rooms = less


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """(node, shard, slot) for every ``node``; sizes differ by at most one, slots count from 0 in each shard.

    ``links`` (src, dst) name the nodes that belong together.  Links that the
    quotas do not allow to keep are cut.
    """
    both = stored(links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                  .where("src != dst").distinct(), "links")
    # Neighbours would swap places for ever if all moved at once: the first of each neighbourhood moves in turn with the rest.
    linked = stored(both.groupBy("src").agg(F.min("dst").alias("least")).select(
        F.col("src").alias("node"), (F.col("src") < F.col("least")).alias("leads"),
        F.least("src", "least").alias("party")), "linked-nodes")
    count = nodes.count()
    quota = count / shards * (1 + SLACK)
    placed = stored(nodes.select("node", F.floor(_unit(F.lit(3), "node") * shards).cast("int").alias("shard")), "shards")
    turn, most, idle = 0, -1, 0
    while idle < 2 and not linked.isEmpty():
        own = placed.select(F.col("node").alias("src"), F.col("shard").alias("own"))
        votes = (both.join(placed.withColumnRenamed("node", "dst"), "dst").groupBy("src", "shard").agg(F.count(F.lit(1)).alias("n")))
        standing = stored(votes.join(own, "src").groupBy(F.col("src").alias("node"), "own").agg(
            F.max(F.struct("n", "shard")).alias("top"),
            F.sum(F.when(F.col("shard") == F.col("own"), F.col("n")).otherwise(0)).alias("here")), "standing")
        kept = standing.agg(F.sum("here")).first()[0]
        # Both kinds of nodes have had their turn in vain, or nothing is left to bring together.
        idle, most = (0, kept) if kept > most else (idle + 1, most)
        wishes = stored(standing.where("top.n > here").join(linked.where(F.col("leads") == F.lit(turn % 2 == 0)), "node").select(
            "node", "party", "own", F.col("top.shard").alias("shard")), "wishes")
        turn += 1
        flows = {(r["own"], r["shard"]): r["count"] for r in wishes.groupBy("own", "shard").count().collect()}
        if not flows or idle == 2:
            continue
        # Documents without links leave in the end for those with links, so they take no room here.
        held = {r["shard"]: r["count"] for r in placed.join(linked, "node", "left_semi").groupBy("shard").count().collect()}
        rooms = _rooms(flows, held, quota)
        room = F.element_at(F.create_map(*[F.lit(x) for pair in rooms.items() for x in pair]), F.col("shard"))
        # A draw weighted by size: large groups mostly come first, while there is room for them.
        sizes = wishes.groupBy("shard", "party").agg(F.count(F.lit(1)).alias("size"))
        drawn = wishes.join(sizes, ["shard", "party"]).withColumn(
            "order", 1 - F.pow(_unit(F.lit(turn), "party"), 1 / F.col("size")))
        ranked = stored(_ranked(drawn, count, shards), "ranked-wishes")
        extent = ranked.groupBy("shard", "party").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        moves = (ranked.join(extent, ["shard", "party"])
                 .where((F.col("last") < room) | ((F.col("first") == 0) & (F.col("rank") < room)))
                 .select("node", F.col("shard").alias("wish")))
        placed = stored(placed.join(moves, "node", "left").select("node", F.coalesce("wish", "shard").alias("shard")), "shards")

    near = (both.join(placed.withColumnRenamed("node", "dst").withColumnRenamed("shard", "there"), "dst")
            .join(placed.withColumnRenamed("node", "src"), "src").where("shard = there")
            .select(F.col("src").alias("node")).distinct().withColumn("near", F.lit(True)))
    party = linked.select("node", "party")
    ordered = placed.join(near, "node", "left").join(party, "node", "left").select(
        "node", "shard", (F.when(F.col("near"), 0.0).otherwise(1.0) + _unit(F.lit(5), F.coalesce("party", "node"))).alias("order"))
    ranked = stored(_ranked(ordered, count, shards), "shard-ranks")
    held = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    even = [count // shards + (s < count % shards) for s in range(shards)]
    # Surplus documents are numbered through; each number has its free place.
    surplus, free, out, holes = 0, 0, [], []
    for s in range(shards):
        more = held.get(s, 0) - even[s]
        out.append(surplus - even[s])
        surplus += max(0, more)
        if more < 0:
            holes.append((free, free - more, s, held.get(s, 0)))
            free -= more
    limit = F.element_at(F.array(*map(F.lit, even)), F.col("shard") + 1)
    number = F.col("rank") + F.element_at(F.array(*map(F.lit, out)), F.col("shard") + 1)
    shard, slot = F.col("shard"), F.col("rank")
    for first, past, s, start in holes:
        here = (F.col("rank") >= limit) & (number >= first) & (number < past)
        shard, slot = F.when(here, F.lit(s)).otherwise(shard), F.when(here, number - first + start).otherwise(slot)
    return ranked.select("node", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document row: (doc_id, size, text_crc32, law, shard, slot, grown_shard).

    Documents with equal texts are linked.  Shards follow the law ``rows``:
    their row counts differ by at most one.  ``size`` is the text's UTF-8 bytes
    plus one; null texts count as empty but are linked with nothing.
    ``grown_shard`` belongs to another law and is null.  Repeated rows each get
    a place of their own.
    """
    text = F.col("text").cast("string")
    filled = F.coalesce(text, F.lit(""))
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("node"), F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(filled) + 1).cast("long").alias("size"), F.crc32(filled.cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("print")), "sharded-rows")
    same = ["print", "text_crc32", "size"]
    groups = rows.where("print is not null").groupBy(*same).agg(
        F.min("node").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = rows.join(groups, same).where("node != dst").select(F.col("node").alias("src"), "dst")
    placed = balanced_shards(rows.select("node"), links, shards)
    return rows.join(placed, "node").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
