"""How text filters interact: what each one removes at every place of every order in which they may run.

All documents of a part are counted by their failure mask, that is which of the
filters they fail.  These counts, at most one per mask, become a decision
diagram with one level per filter.  Following the branch that passes every
filter gives what each step of an order removes.  The next order differs by two
neighbouring filters, so only two levels of the diagram are rebuilt.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import join_narrow, ship_package, stored

#: What is counted of the documents: all of them, those of good quality, toxic ones.
MEASURES = ("docs", "good", "toxic")
_NONE = (0,) * len(MEASURES)
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places k whose items, swapped with those at k + 1 one after the other, lead through all orders of n items."""
    if n < 2:
        return
    inner = neighbour_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1)  # the last item moves to the front
        k = next(inner, None)
        if k is None:
            return
        yield k + 1
        yield from range(n - 1)  # and back
        k = next(inner, None)
        if k is None:
            return
        yield k


class Diagram:
    """Counts by failure mask as a reduced decision diagram: equal parts of it are one node."""

    def __init__(self, filters: str, counts: dict[int, tuple]):
        """``counts`` has, per mask, the ``MEASURES``; bit i of a mask is set where the i-th filter fails."""
        self.order = list(filters)
        self.weights: list[tuple] = []
        self.children: list[tuple | None] = []
        self.known: dict[tuple, int] = {}
        self.root = self._build(counts, 0)

    def _leaf(self, weight: tuple) -> int:
        return self._node(("leaf", weight), weight, None)

    def _branch(self, passing: int, failing: int) -> int:
        weight = tuple(a + b for a, b in zip(self.weights[passing], self.weights[failing]))
        return self._node((passing, failing), weight, (passing, failing))

    def _node(self, key: tuple, weight: tuple, children: tuple | None) -> int:
        if key not in self.known:
            self.known[key] = len(self.weights)
            self.weights.append(weight)
            self.children.append(children)
        return self.known[key]

    def _build(self, counts: dict[int, tuple], level: int) -> int:
        if level == len(self.order):
            return self._leaf(next(iter(counts.values()), _NONE))
        passing = {m: c for m, c in counts.items() if not m >> level & 1}
        failing = {m: c for m, c in counts.items() if m >> level & 1}
        return self._branch(self._build(passing, level + 1), self._build(failing, level + 1))

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and the next one."""
        def rebuilt(node: int, above: int) -> int:
            passing, failing = self.children[node]
            if above:
                return self._branch(rebuilt(passing, above - 1), rebuilt(failing, above - 1))
            (a, b), (c, d) = self.children[passing], self.children[failing]
            return self._branch(self._branch(a, c), self._branch(b, d))

        self.root = rebuilt(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple, tuple]]:
        """(filter, weight kept after it, weight removed by it) along the branch that passes every filter."""
        node = self.root
        for name in self.order:
            node, removed = self.children[node]
            yield name, self.weights[node], self.weights[removed]


def orders(filters: str, counts: dict[int, tuple]) -> pd.DataFrame:
    """One row per order of the filters and step, for one part."""
    fails = {f: sum(c[0] for m, c in counts.items() if m >> i & 1) for i, f in enumerate(filters)}
    alone = {f: counts.get(1 << i, _NONE)[0] for i, f in enumerate(filters)}
    diagram, rows = Diagram(filters, counts), []
    swaps = neighbour_swaps(len(filters))
    while True:
        name = "".join(diagram.order)
        for step, (f, kept, removed) in enumerate(diagram.steps(), 1):
            rows.append((name, step, kept[0], removed[0], fails[f] - removed[0], alone[f], removed[1], removed[2]))
        k = next(swaps, None)
        if k is None:
            break
        diagram.swap(k)
    table = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                        "good_lost", "toxic_lost"])
    by_filter = [o[s - 1] for o, s in zip(table.filter_order, table.step)]
    return table.assign(shapley=table.groupby(by_filter)["removed"].transform("sum"))


def audit_filters(failed: DataFrame, n_filters: int) -> DataFrame:
    """What every filter removes in every order, per part.

    ``failed`` has one row per document: part (null counts as an empty text),
    mask (bit i is set where filter i fails) and the booleans good and toxic
    (null counts as false).  Filters are called A, B, C and so on.  Per part,
    order and step: documents kept after the step, removed by it, redundant
    (they fail its filter but were gone), unique_fails (they fail that filter
    only), good_lost and toxic_lost among the removed, and shapley, what the
    filter removes summed over all orders.  No documents, no rows.
    """
    names = _LETTERS[:n_filters]
    # At most 2 ** n_filters rows per part are left, however many documents share it.
    counts = failed.groupBy(F.coalesce("part", F.lit("")).alias("part"), "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def run(table: pd.DataFrame) -> pd.DataFrame:
        found = orders(names, {m: tuple(c) for m, *c in table[["mask", *MEASURES]].itertuples(index=False)})
        return found.assign(part=table.part.iloc[0])

    ship_package(failed.sparkSession)
    return counts.groupBy("part").applyInPandas(
        run, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
             "good_lost long, toxic_lost long, shapley long")


def failure_masks(docs: DataFrame, conditions: list[Column], part: str) -> DataFrame:
    """(doc_id, part, mask) of all documents, the last filter being that of repeated texts.

    ``conditions`` say, in order, where the other filters fail; they may use the
    columns of ``docs`` and are computed in the same scan as the text's digest.
    A text is a repeat if any smaller doc_id has the same one.  A null text
    counts as empty; a null doc_id is neither smaller nor larger than others.
    """
    bits = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))
    seen = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(part).cast("string").alias("part"),
                              bits.cast("int").alias("mask"),
                              F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256).alias("digest")),
                  "failure-masks")
    firsts = seen.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")) \
                 .where("first_id < last_id").select("digest", "first_id")
    repeated = F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))
    return join_narrow(seen, stored(firsts, "first-copies"), "digest", "left").select(
        "doc_id", "part", (F.col("mask") + F.when(repeated, 1 << len(conditions)).otherwise(0)).alias("mask"))


def text_conditions(text: Column) -> list[Column]:
    """Where a text fails: too few words, too few different ones, too many capitals, symbols of code or markup."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 3 * F.length(text), text.rlike(r"[#$%&*|]")]


def audit_text_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``audit_filters`` for the filters of ``text_conditions`` and, last, that of repeated texts.

    ``labels`` has doc_id, quality and toxic; documents without labels count as
    neither good nor toxic, and of repeated label rows any mark counts.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    conditions = text_conditions(F.col("text"))
    masks = failure_masks(docs, conditions, part)
    return audit_filters(join_narrow(masks, stored(marks, "marks"), "doc_id", "left"), len(conditions) + 1)
