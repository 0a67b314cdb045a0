"""Document fingerprints that tell how much two texts share: invertible Bloom lookup sketches.

A text is cut into paragraphs at the ends of lines and sentences, and inside
long ones after every 40 characters and the word they end in.  Their digests
are all entered into a table of cells that hold counts and exclusive-or sums;
this table is the fingerprint.  Two fingerprints subtract cell by cell, so
shared paragraphs vanish, and peeling the difference recovers the digests that
differ.  If too many differ and peeling gets stuck, both texts get larger
tables, until it succeeds.

Spark cuts, digests and pairs the texts; the tables of a whole batch of
documents lie side by side in arrays and are filled and peeled together.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import join_narrow, map_batches, stored
from claimlens.llm.words import mix

#: Ends with its sentence or line; a long one ends after a word, so that an inserted letter rarely moves what follows.
PARAGRAPH = r"(?:[^\n.!?]{40}[^\n.!?\s]*|[^\n.!?]+)[.!?]*|[.!?]+"
#: Cells per third of a fingerprint's table.
THIRD = 32
#: Cells per third of larger tables for each digest of the two texts, in turn until peeling succeeds.
ROOM = (0.5, 0.75, 1.5)
ROWS = 4096
#: Documents that one window of neighbours holds, about.
BUCKET_DOCUMENTS = 2_000
LEAVES = 512
_CELL = np.dtype([("cell", "u1"), ("n", "<i4"), ("key", "<u8"), ("check", "<u8")])
_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
           "near_next double, edited_lost array<long>, edited_gained array<long>")


class Digests(NamedTuple):
    """Distinct paragraph digests of several texts: ``keys`` with the number of the text that has each."""

    keys: np.ndarray
    text: np.ndarray

    def of(self, chosen: np.ndarray) -> Digests:
        """Those of some texts, numbered anew in that order."""
        number = np.full(max(int(self.text.max(initial=-1)), int(chosen.max(initial=-1))) + 1, -1)
        number[chosen] = np.arange(len(chosen))
        text = number[self.text]
        return Digests(self.keys[text >= 0], text[text >= 0])


class Tables:
    """One table of cells per text, laid out one after the other; text i has ``3 * thirds[i]`` cells."""

    def __init__(self, thirds: np.ndarray):
        self.thirds = thirds.astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(3 * self.thirds)])
        self.n = np.zeros(self.starts[-1], dtype=np.int64)
        self.key, self.check = (np.zeros(self.starts[-1], dtype=np.uint64) for _ in range(2))

    def enter(self, digests: Digests, sign: np.ndarray | int = 1) -> Tables:
        """Add every digest to one cell in each third of its text's table (or take it out again)."""
        third, checks = self.thirds[digests.text], mix(digests.keys)
        for t in range(3):
            inside = (digests.keys >> np.uint64(10 + 17 * t)) % third.astype(np.uint64)
            at = self.starts[digests.text] + t * third + inside.astype(np.int64)
            np.add.at(self.n, at, sign)
            np.bitwise_xor.at(self.key, at, digests.keys)
            np.bitwise_xor.at(self.check, at, checks)
        return self

    def minus(self, other: Tables) -> Tables:
        out = Tables(self.thirds)
        out.n, out.key, out.check = self.n - other.n, self.key ^ other.key, self.check ^ other.check
        return out

    def peel(self) -> tuple[Digests, np.ndarray, np.ndarray]:
        """(digests taken out, 1 or -1 for each, texts whose table did not come out empty); empties the tables."""
        text = np.repeat(np.arange(len(self.thirds)), 3 * self.thirds)
        third = (np.arange(len(text)) - self.starts[text]) // self.thirds[text]
        found, signs, idle = [], [], 0
        for turn in range(300):  # far more than a table needs
            # Within a third every digest has one cell only, so none is taken out twice.
            pure = np.flatnonzero((np.abs(self.n) == 1) & (third == turn % 3))
            pure = pure[mix(self.key[pure]) == self.check[pure]]
            idle = 0 if len(pure) else idle + 1
            if idle == 3:
                break
            out, sign = Digests(self.key[pure], text[pure]), self.n[pure]
            self.enter(out, -sign)
            found.append(out)
            signs.append(sign)
        left = np.unique(text[(self.n != 0) | (self.key != 0)])
        return Digests(*(np.concatenate(x) for x in zip(*found, (self.key[:0], text[:0])))), np.concatenate([*signs, self.n[:0]]), left

    def packed(self, sizes: np.ndarray) -> list[str]:
        """Every table as a string: the number of digests, and its cells that are not empty."""
        out = []
        for size, lo, hi in zip(sizes, self.starts[:-1], self.starts[1:]):
            at = np.flatnonzero(self.n[lo:hi])
            cells = np.empty(len(at), dtype=_CELL)
            cells["cell"], cells["n"], cells["key"], cells["check"] = at, self.n[lo + at], self.key[lo + at], self.check[lo + at]
            out.append(f"{size}-{base64.b64encode(cells.tobytes()).decode()}")
        return out


def paragraphs(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def apart(a: Digests, b: Digests, tables_a: Tables, tables_b: Tables) -> tuple[Digests, np.ndarray]:
    """(digest, sign) of every digest that only text i of ``a`` (1) or only text i of ``b`` (-1) has."""
    sizes = np.bincount(a.text, minlength=len(tables_a.thirds)) + np.bincount(b.text, minlength=len(tables_a.thirds))
    found, signs, left = tables_a.minus(tables_b).peel()
    done = ~np.isin(found.text, left)
    parts, all_signs = [(found.keys[done], found.text[done])], [signs[done]]
    for room in ROOM:
        if not len(left):
            break
        thirds = np.maximum(2 * THIRD, np.ceil(sizes[left] * room))
        found, signs, stuck = Tables(thirds).enter(a.of(left)).minus(Tables(thirds).enter(b.of(left))).peel()
        done = ~np.isin(found.text, stuck)
        parts.append((found.keys[done], left[found.text[done]]))
        all_signs.append(signs[done])
        left = left[stuck]
    for i in left:  # digests that share all their cells, which no table tells apart
        for x, y, sign in ((a, b, 1), (b, a, -1)):
            own = np.setdiff1d(x.keys[x.text == i], y.keys[y.text == i])
            parts.append((own, np.full(len(own), i)))
            all_signs.append(np.full(len(own), sign))
    return Digests(*(np.concatenate(x) for x in zip(*parts))), np.concatenate(all_signs)


def likeness(total: np.ndarray, differing: np.ndarray) -> np.ndarray:
    """Shared part (0 to 1) of all digests of two texts that have ``total`` digests, ``differing`` of them in one text only."""
    return np.where(total == 0, 1.0, (total - differing) / np.maximum(total + differing, 1))


def stored_likeness(a: str, b: str) -> float | None:
    """How alike two fingerprints are; None if their texts differ too much for these tables to tell."""
    tables, total = [], 0
    for text in (a, b):
        size, cells = text.split("-")
        cells = np.frombuffer(base64.b64decode(cells), dtype=_CELL)
        table = Tables(np.array([THIRD]))
        table.n[cells["cell"]], table.key[cells["cell"]], table.check[cells["cell"]] = cells["n"], cells["key"], cells["check"]
        tables.append(table)
        total += int(size)
    found, _, left = tables[0].minus(tables[1]).peel()
    return None if len(left) else float(likeness(np.array(total), np.array(len(found.keys))))


def _lists(digests: Digests, rows: int) -> pa.Array:
    order = np.argsort(digests.text, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(digests.text, minlength=rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(digests.keys[order].view(np.int64)))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for lo in range(0, whole.num_rows, ROWS):
            batch = whole.slice(lo, ROWS)
            n = batch.num_rows
            texts, tables, sizes = [], [], []
            for name in ("own", "other", "next_own"):
                column = batch.column(name)
                sizes.append(np.diff(np.asarray(column.offsets)))
                texts.append(Digests(column.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(n), sizes[-1])))
                tables.append(Tables(np.full(n, THIRD)).enter(texts[-1]))
            changes, sign = apart(texts[0], texts[1], tables[0], tables[1])
            to_next, _ = apart(texts[0], texts[2], tables[0], tables[2])
            near = [likeness(sizes[0] + sizes[i], np.bincount(d.text, minlength=n)) for i, d in ((1, changes), (2, to_next))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_chars", "edited_sha256")),
                 *(pa.array(tables[i].packed(sizes[i]), pa.string()) for i in (0, 1)), *map(pa.array, near),
                 *(_lists(Digests(changes.keys[sign == s], changes.text[sign == s]), n) for s in (1, -1))],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
                       "edited_lost", "edited_gained"])


def _bucket(doc_id: Column, edges: list[int], parts: int) -> Column:
    """Number of the stretch between ``edges`` that holds ``doc_id``, each cut into equal ``parts``."""
    def leaf(lo: int, hi: int) -> Column:
        if hi - lo == 1:
            width = max(1, edges[hi] - edges[lo])
            inside = F.floor((doc_id - edges[lo]) / F.lit(float(width)) * parts)
            return lo * parts + F.greatest(F.lit(0), F.least(F.lit(parts - 1), inside))
        mid = (lo + hi) // 2
        return F.when(doc_id < edges[mid], leaf(lo, mid)).otherwise(leaf(mid, hi))
    return leaf(0, len(edges) - 1).cast("long")


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row of the next smaller doc_id; after the least comes the greatest.

    Rows are dealt into stretches of doc_id, each with a copy of the first row
    of the stretch that follows, so no task sees more than one stretch.
    """
    ids = rows.select("doc_id")
    count = ids.count()
    leaves = max(1, min(LEAVES, count // BUCKET_DOCUMENTS))
    edges = ids.agg(F.percentile_approx("doc_id", [i / leaves for i in range(leaves + 1)], 10_000)).first()[0] or [0, 1]
    edges = sorted({*edges})
    edges.append(edges[-1] + 1)
    bucket = _bucket(F.col("doc_id"), edges, max(1, count // leaves // (2 * BUCKET_DOCUMENTS)))
    firsts = ids.groupBy(bucket.alias("own")).agg(F.max("doc_id").alias("doc_id"))
    above = Window.orderBy("own")
    # One row per stretch.
    guests = stored(firsts.select("doc_id", F.lead("own").over(above).alias("above"), F.min("own").over(
        above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("lowest"))
        .select("doc_id", F.coalesce("above", "lowest").alias("guest_of"), F.col("above").isNull().alias("last")), "guests")
    own = F.struct(bucket.alias("bucket"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("guest_of").alias("bucket"), F.when(F.col("last"), 2).otherwise(1).alias("guest"))
    dealt = join_narrow(rows, guests, "doc_id", "left").withColumn(
        "seat", F.explode(F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    order = Window.partitionBy("seat.bucket").orderBy("seat.guest", F.desc("doc_id"))
    return dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("seat.guest = 0") \
                .drop("seat", "guest_of", "last")


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited version has the last half of the code points replaced by the
    first as many (or all) of the next document's, in descending order of
    doc_id; after the last comes the first.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness to the edited version and to the next document), and the digests
    of the paragraphs that the edit took out (edited_lost) and brought in
    (edited_gained).  Null texts count as empty; two texts without paragraphs
    are alike.  A null doc_id comes after all others; of rows with equal ids
    any may come first.
    """
    least = docs.agg(F.min(F.col("doc_id").cast("long"))).first()[0] or 0
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least - 1)).alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("own", paragraphs(F.col("text")))
    paired = with_next(rows, ["text", "own"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)))
    found = map_batches(edited.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "own",
        paragraphs(F.col("edited")).alias("other"), "next_own"), _compare, _RESULT)
    return found.withColumn("doc_id", F.when(F.col("doc_id") >= least, F.col("doc_id")))
