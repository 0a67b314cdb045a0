"""Self-join of documents on the Jaccard similarity of their word n-grams, with a prefix tree.

Every document is a set of n-gram hashes, ordered from rare to frequent.  The
join finds all links of at least the wanted similarity, as far as they change
which documents hang together, without pairing up the members of a group:

1. Documents with equal sets are one class; its least doc_id stands for it.
2. At most ``slack`` grams of a set may be missing from a linked partner.  So
   a set whose shared grams (in a fixed quarter of hash space) are too few has
   no partner, and two linked sets share one of their rarest few grams.  Sets
   that hang together by such grams form a family.  Families too large for one
   round are formed anew by the rarest of all their grams, which common
   passages are not among.
3. Inside a family, member sets are stored in a prefix tree and every set
   walks down it: overlap is counted once for a shared path, and a subtree is
   left as soon as the lengths that remain cannot reach the similarity.
   Members that are known to hang together are not compared again.

A family of any size is handled: it is cut into slices, a bounded number of
members acts as tree per round, and rounds go on until no two members of
different components remain uncompared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.components import least_labels
from claimlens.llm.storage import join_narrow, map_batches, stored
from claimlens.llm.words import NON_SPACE, column_words, mix, shingles

#: Sets that act as tree members in one round, by bytes and by number; a slice has up to twice as many that walk.
TREE_BYTES = 4 << 20
TREE_SETS = 2000
TREE_MEMBERS = 400
BLOCK = 128
_EMPTY = np.zeros(0, dtype=np.uint64)


def _slack(n: int, percent: int) -> int:
    """How many of ``n`` grams a partner of at least this similarity may lack."""
    return n * (100 - percent) // 100


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for part in column_words(texts, NON_SPACE, lower=True):
        for lo, hi in zip(part.bounds[:-1], part.bounds[1:]):
            yield np.unique(shingles(part.hashes[lo:hi], words))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(_signed(np.concatenate([*arrays, _EMPTY]))))


def _probe_grams(grams: np.ndarray, percent: int) -> np.ndarray:
    """Grams by which a set looks for partners.

    A quarter of hash space, marked by an even last bit.  If a partner could
    lack all of those, every gram is added, marked by an odd last bit.
    """
    part = grams[grams < np.uint64(1 << 62)] & ~np.uint64(1)
    if len(part) <= _slack(len(grams), percent):
        part = np.concatenate([part, grams | np.uint64(1)])
    return part


def _describe(percent: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, quarter, key_a, key_b, grams = [], [], [], [], []
            for s in _sets(batch.column(1), words):
                size.append(len(s))
                key_a.append(int(mix(s).sum(dtype=np.uint64)))
                key_b.append(int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
                grams.append(_probe_grams(s, percent))
                quarter.append(int((grams[-1] & np.uint64(1) == 0).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(quarter, pa.int64()),
                 pa.array(_signed(np.array(key_a, dtype=np.uint64))),
                 pa.array(_signed(np.array(key_b, dtype=np.uint64))), _lists(grams)],
                names=["doc_id", "n_shingles", "quarter", "key_a", "key_b", "grams"])
    return run


def _pack(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([s.tobytes() for s in _sets(batch.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], names=["doc_id", "grams"])
    return run


class PrefixTree:
    """Sets of ascending gram ranks (rarest first), stored by common beginnings."""

    def __init__(self, sets: list[np.ndarray], groups: list[int], percent: int):
        """``groups`` names what each set is known to hang together with."""
        self.sets, self.groups, self.percent = sets, groups, percent
        self.by_rare: dict[int, dict[int, list[int]]] = {}
        for i, s in enumerate(sets):
            for gram in s[:_slack(len(s), percent) + 1].tolist():
                self.by_rare.setdefault(gram, {}).setdefault(groups[i], []).append(i)
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        self.root = self._node(order, 0) if order else None

    def _node(self, ids: list[int], depth: int) -> tuple:
        """(grams of this stretch, depth after it, shortest and longest set below, all sets below, those ending here, children)."""
        first, last = self.sets[ids[0]], self.sets[ids[-1]]
        most = min(len(first), len(last))
        apart = np.flatnonzero(first[depth:most] != last[depth:most])
        end = depth + int(apart[0]) if len(apart) else most
        here, children, at = [], [], 0
        while at < len(ids) and len(self.sets[ids[at]]) == end:
            here.append(ids[at])
            at += 1
        while at < len(ids):
            to = at
            while to < len(ids) and self.sets[ids[to]][end] == self.sets[ids[at]][end]:
                to += 1
            children.append(self._node(ids[at:to], end))
            at = to
        sizes = [len(self.sets[i]) for i in ids]
        return first[depth:end], end, min(sizes), max(sizes), set(ids), here, children

    def similar(self, grams: np.ndarray, skip) -> Iterator[int]:
        """Stored sets whose Jaccard similarity with ``grams`` is high enough, but for those of groups to skip."""
        n, percent = len(grams), self.percent
        # Similar sets have one of their rarest grams in common.
        wanted = {i for gram in grams[:_slack(n, percent) + 1].tolist()
                  for group, members in self.by_rare.get(gram, {}).items() if not skip(group) for i in members}
        stack = [(self.root, 0, 0)] if wanted else []

        def reachable(shared: int, used: int, depth: int, shortest: int, longest: int) -> bool:
            best = min(max(n - used + depth, shortest), longest)
            return (100 + percent) * (shared + min(n - used, best - depth)) >= percent * (n + best)

        while stack:
            (stretch, end, shortest, longest, below, here, children), shared, used = stack.pop()
            if wanted.isdisjoint(below):
                continue
            depth = end - len(stretch)
            for at in range(0, len(stretch), BLOCK):
                block = stretch[at:at + BLOCK]
                spots = np.searchsorted(grams, block)
                shared += int((grams[np.minimum(spots, n - 1)] == block).sum())
                used = int(np.searchsorted(grams, block[-1], side="right"))
                depth += len(block)
                if not reachable(shared, used, depth, shortest, longest):
                    break
            else:
                for i in here:
                    if i in wanted and (100 + percent) * shared >= percent * (n + end) and not skip(self.groups[i]):
                        yield i
                stack.extend((child, shared, used) for child in children)


def _rare_first(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Each set as ascending ranks of its grams, where grams of fewer sets rank lower."""
    grams, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), dtype=np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(grams))
    return [np.sort(part) for part in np.split(rank[at], np.cumsum([len(s) for s in sets])[:-1])]


def _walk(percent: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Links from each set of a slice to the least of those it hangs together with, as far as the tree tells."""
        # In this order two tree members meet in just one slice: that where the later one walks.
        table = table.sort_by("doc_id")
        ids, comps = table.column("doc_id").to_pylist(), table.column("component").to_pylist()
        in_tree, probes = table.column("in_tree").to_pylist(), table.column("probes").to_pylist()
        sets = _rare_first([np.frombuffer(x.as_py(), dtype=np.uint64) for x in table.column("grams")])
        parent = {c: c for c in comps}

        def root(c: int) -> int:
            while parent[c] != c:
                parent[c] = parent[parent[c]]
                c = parent[c]
            return c

        stored_sets = [i for i, t in enumerate(in_tree) if t]
        at, size = 0, 25
        while at < len(stored_sets):
            # The first trees are small: they join most copies, which later trees then skip as one group.
            members = stored_sets[at:at + size]
            tree = PrefixTree([sets[i] for i in members], [root(comps[i]) for i in members], percent)
            for i, ranks in enumerate(sets):
                if probes[i] and (not in_tree[i] or i >= members[0]):
                    for m in tree.similar(ranks, lambda group: root(group) == root(comps[i])):
                        parent[root(comps[i])] = root(comps[members[m]])
            at, size = at + size, min(2 * size, TREE_MEMBERS)
        least: dict[int, int] = {}
        for i, c in zip(ids, comps):
            least[root(c)] = min(i, least.get(root(c), i))
        links = [(i, least[root(c)]) for i, c in zip(ids, comps) if i != least[root(c)]]
        return pa.table({"family": pa.array([key[0].as_py()] * len(links), pa.int64()),
                         "src": pa.array([a for a, _ in links], pa.int64()),
                         "dst": pa.array([b for _, b in links], pa.int64())})
    return run


def _families(packed: DataFrame, percent: int) -> DataFrame:
    """(doc_id, family) of sets that share one of their rarest grams, directly or through others."""
    slack = F.expr(f"n_shingles * {100 - percent} div 100")
    grams = packed.select("doc_id", slack.alias("slack"), F.explode("probe").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    totals = grams.groupBy("doc_id", F.expr("gram & 1").alias("kind")).agg(F.count(F.lit(1)).alias("total"))
    shared = grams.join(counts, "gram").withColumn("kind", F.expr("gram & 1"))
    # One document's grams at a time; those of one document only come first in the order and are not listed.
    own = Window.partitionBy("doc_id", "kind")
    rare = (shared.select("*", F.row_number().over(own.orderBy("docs", "gram")).alias("place"),
                          F.count(F.lit(1)).over(own).alias("listed"))
            .join(totals, ["doc_id", "kind"])
            .where("place <= slack + 1 - (total - listed)").select("doc_id", "gram"))
    rare = stored(rare, "rare-grams")
    hubs = rare.groupBy("gram").agg(F.min("doc_id").alias("dst"), F.count(F.lit(1)).alias("docs")).where("docs > 1")
    # A document leads to a few hubs; they are tied to the least of them, which leaves far fewer links to follow.
    led = rare.join(hubs, "gram").groupBy("doc_id").agg(F.array_distinct(F.collect_list("dst")).alias("hubs"))
    edges = led.select(F.explode(F.array_union("hubs", F.array("doc_id"))).alias("src"), F.array_min("hubs").alias("dst")) \
               .where("src != dst").distinct()
    return least_labels(edges).select(F.col("node").alias("doc_id"), F.col("label").alias("family"))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed sets as lists of all their grams to look for partners by."""
    for batch in batches:
        sets = [np.frombuffer(packed.as_py(), dtype=np.uint64) | np.uint64(1) for packed in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
                                         names=["doc_id", "n_shingles", "probe"])


def _parted(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` (doc_id, grams, family) with large families parted, and without sets that turn out to have no partner.

    A quarter of the grams tells partners from others only roughly: one common
    passage is enough to tie thousands of sets.  Among all grams of a set its
    rarest few are much rarer, and linked sets share one of those as well.
    """
    large = stored(sets.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("grams")).alias("bytes"))
                   .where((F.col("n") > TREE_SETS) | (F.col("bytes") > TREE_BYTES)).select("family"), "large-families")
    if large.isEmpty():
        return sets
    crowded = join_narrow(sets, large, "family").select("doc_id", "grams")
    parts = stored(_families(map_batches(crowded, _unpack, "doc_id long, n_shingles long, probe array<long>"), percent),
                   "parted-families")
    return join_narrow(sets, large, "family", "left_anti").unionByName(join_narrow(crowded, parts, "doc_id"))


def _components(sets: DataFrame, percent: int) -> DataFrame:
    """(node, label) of all sets (family, doc_id, grams) that link with others of their family; label is the least id."""
    waiting = sets.withColumn("component", F.col("doc_id"))
    stars = links = None
    turn = 0
    while True:
        parts = waiting.groupBy("family", "component").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.length("grams")).alias("bytes"),
            F.min(F.struct(F.xxhash64("doc_id").alias("h"), "doc_id")).alias("one"))
        # The largest and the smallest component of a family differ if it has more than one.
        families = parts.groupBy("family").agg(
            F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.max(F.struct("n", "component", "bytes")).alias("top"),
            F.min(F.struct("n", "component", "one")).alias("least"), F.count(F.lit(1)).alias("components")).where("components > 1")
        plan = stored(families.select(
            "family", F.col("top.component").alias("largest"), F.col("least.one.doc_id").alias("chosen"),
            F.ceil(F.greatest(F.col("bytes") / (2 * TREE_BYTES), F.col("n") / (2 * TREE_SETS))).cast("int").alias("slices"),
            F.least(TREE_BYTES / (F.col("bytes") - F.col("top.bytes")),
                    TREE_SETS / (F.col("n") - F.col("top.n"))).alias("share")), "tree-plan")
        if turn and plan.isEmpty():
            break
        # All but the largest component take turns as tree members; small families do so in one round.
        unit = (F.xxhash64("doc_id", F.lit(turn)) / F.lit(2.0 ** 64)) + 0.5
        round_sets = join_narrow(waiting, plan, "family").withColumn(
            "in_tree", (F.col("component") != F.col("largest"))
            & ((F.col("share") >= 1) | (unit < F.col("share")) | (F.col("doc_id") == F.col("chosen"))))
        own = F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")
        dealt = round_sets.withColumn("slice", F.explode(F.when(
            F.col("in_tree"), F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array(own)))) \
            .select("family", "slice", "doc_id", "component", "in_tree", (own == F.col("slice")).alias("probes"), "grams")
        found = stored(dealt.groupBy("family", "slice").applyInArrow(_walk(percent), "family long, src long, dst long"),
                       "tree-links")
        if not turn:
            # Links of a family that was one slice with one tree lead to the least member already.
            large = plan.where("share < 1 or slices > 1").select("family")
            stars = found.join(large, "family", "left_anti").select(F.col("src").alias("node"), F.col("dst").alias("label"))
            if large.isEmpty():
                return stars
            links = found.join(large, "family", "left_semi").select("src", "dst")
        else:
            links = links.unionByName(found.select("src", "dst"))
        labels = least_labels(links)
        left = round_sets.where(~F.col("in_tree") & (F.col("share") < 1))
        waiting = stored(left.drop("component").join(
            labels.select(F.col("node").alias("doc_id"), F.col("label").alias("component")),
            "doc_id", "left").select("family", "doc_id", "grams", F.coalesce("component", "doc_id").alias("component")),
            "tree-waiting")
        # The labels so far stand for all links found so far.
        links = labels.select(F.col("node").alias("src"), F.col("label").alias("dst"))
        turn += 1
    return stars.unionByName(labels)


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id).

    Texts are compared as sets of ``words``-word shingles (A-Z in lower case,
    words parted by white space; a shorter text is one shingle).  Two documents
    link when 100 * shared >= ``percent`` * union; ``component_id`` is the least
    doc_id that a document reaches by links.  Documents without words (null,
    empty or blank texts) have no shingles and stay alone.  ``doc_id`` must be
    unique and not null; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(map_batches(
        texts,
        _describe(percent, words),
        "doc_id long, n_shingles long, quarter long, key_a long, key_b long, grams array<long>"), "gram-sets")
    filled = described.where("n_shingles > 0")

    # A gram of one class only counts against its sets; hot grams fold into one row per map task.
    lonely = (filled.select("key_a", F.explode("grams").alias("gram"))
              .groupBy("gram").agg(F.min("key_a").alias("key_a"), F.max("key_a").alias("other"))
              .where("key_a = other")
              .groupBy("key_a").agg(F.count_if(F.expr("gram & 1 = 0")).alias("lonely"),
                                    F.count_if(F.expr("gram & 1 = 1")).alias("lonely_all")))
    classes = filled.groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"),
        F.min("quarter").alias("quarter"), F.min(F.size("grams")).alias("looked_up"), F.count(F.lit(1)).alias("copies"))
    slack = F.expr(f"n_shingles * {100 - percent} div 100")
    missing, missing_all = F.coalesce("lonely", F.lit(0)), F.coalesce("lonely_all", F.lit(0))
    hopeful = (classes.join(lonely, "key_a", "left")
               .where(((missing <= slack) & (missing < F.col("quarter")))
                      | ((missing_all <= slack) & (missing_all < F.col("looked_up") - F.col("quarter"))))
               .select(F.col("first_id").alias("doc_id")))
    hopeful = stored(hopeful, "hopeful-sets")

    probes = described.select("doc_id", "n_shingles", F.col("grams").alias("probe"))
    families = _families(join_narrow(probes, hopeful, "doc_id"), percent)
    families = stored(families, "gram-families")
    sets = map_batches(join_narrow(texts, families.select("doc_id"), "doc_id"), _pack(words), "doc_id long, grams binary")
    labels = _components(_parted(stored(join_narrow(sets, families, "doc_id"), "family-sets"), percent), percent)

    # Copies of one set hang on its first document.
    copies = described.join(classes.where("copies > 1").select("key_a", "key_b", "first_id"), ["key_a", "key_b"]) \
                      .where("n_shingles > 0").select("doc_id", "first_id")
    firsts = described.select("doc_id", "n_shingles").join(copies, "doc_id", "left") \
                      .withColumn("first_id", F.coalesce("first_id", "doc_id"))
    return firsts.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left") \
                 .select("doc_id", "n_shingles", F.coalesce("label", "first_id").alias("component_id"))
