"""Vectors as short codes: one byte per part, the nearest entry of that part's trained codebook.

Training alternates between assigning parts to entries and moving the entries.
A part keeps a lower bound on its distance to all entries but its own, with a
stamp: the round in which it was measured.  All codebooks so far are at hand,
so a later round lowers that bound by the longest net move of an entry between
the two codebooks, which is at most the sum of its moves from round to round.
Only parts whose own entry may no longer be nearest are compared with all
entries again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import BROADCAST_ROWS, map_batches, stored

#: Components are whole multiples of 1 / SCALE.
SCALE = 256
#: Larger whole components would leave the range in which squared distances are exact in 64-bit floats.
LARGEST = 1 << 20
#: A bound is lowered by this share, far more than any rounding error.
MARGIN = 1e-6
ROWS = 4096

_STATE = "vec_id long, label int, components array<int>, code binary, bound binary, stamp binary"


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest entry, lower bound on the distance to all others) of every part; ties go to the lower index."""
    squares = (codebook ** 2).sum(1) - 2 * parts @ codebook.T
    best = squares.argmin(1)
    rows = np.arange(len(parts))
    squares[rows, best] = np.inf
    second = np.maximum(squares.min(1) + (parts ** 2).sum(1), 0)
    return best, np.sqrt(second) * (1 - MARGIN)


def longest_move(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For every entry, the longest net move between two codebooks of any entry but itself."""
    moves = np.sqrt(((new - old) ** 2).sum(1))
    out = np.full(len(moves), moves.max())
    top = moves.argmax()
    out[top] = np.delete(moves, top).max(initial=0.0)
    return out


def assign(parts: np.ndarray, history: list[np.ndarray], code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> int:
    """Bring the codes of one part position up to date with the last codebook of ``history``, in place.

    Returns how many parts had to be compared with all entries.
    """
    now = len(history) - 1
    own = np.sqrt(((parts - history[now][code]) ** 2).sum(1))
    left = bound.astype(np.float64)
    for then in range(now):
        at = np.flatnonzero(stamp == then)
        left[at] -= longest_move(history[then], history[now])[code[at]] * (1 + MARGIN)
    unsure = np.flatnonzero(own >= left)
    code[unsure], bound[unsure] = nearest(parts[unsure], history[now])
    stamp[unsure] = now
    return len(unsure)


def _components(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


def _scan(history: np.ndarray):
    """Assign all parts by the last codebook; ``history`` is (rounds, part positions, entries, components of a part)."""
    rounds, places, _, size = history.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, ROWS):
                batch = whole.slice(lo, ROWS)
                n = batch.num_rows
                parts = _components(batch.column("components"), places * size).reshape(n, places, size)
                if batch.column("code").null_count:
                    code, stamp = np.zeros((n, places), dtype=np.uint8), np.zeros((n, places), dtype=np.uint8)
                    bound = np.full((n, places), -np.inf, dtype=np.float32)  # nothing is known yet
                else:
                    code, bound, stamp = (
                        np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=t).reshape(n, places).copy()
                        for c, t in (("code", np.uint8), ("bound", np.float32), ("stamp", np.uint8)))
                for p in range(places):
                    assign(parts[:, p], list(history[:, p]), code[:, p], bound[:, p], stamp[:, p])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), batch.column("components"),
                     *(pa.array([row.tobytes() for row in a], pa.binary()) for a in (code, bound, stamp))],
                    names=["vec_id", "label", "components", "code", "bound", "stamp"])
    return run


def _sums(places: int, entries: int, size: int):
    """Count and component sums of the parts of every entry, once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(places * entries, dtype=np.int64), np.zeros((places * entries, size), dtype=np.int64)
        for batch in batches:
            parts = _components(batch.column("components"), places * size).reshape(-1, size)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, places)
            slot = (code + np.arange(places) * entries).ravel()
            counts += np.bincount(slot, minlength=len(counts))
            for i in range(size):
                sums[:, i] += np.bincount(slot, weights=parts[:, i], minlength=len(counts)).astype(np.int64)
        used = np.flatnonzero(counts)
        for i in range(size):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), i)), pa.array(counts[used]),
                                              pa.array(sums[used, i])], names=["slot", "place", "n", "total"])
    return run


def _moved(state: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """The codebook after every used entry moved to the mean of its parts, rounded down."""
    places, entries, size = codebook.shape
    sums = map_batches(state.select("components", "code"), _sums(places, entries, size),
                       "slot long, place long, n long, total long")
    new = codebook.reshape(-1, size).copy()
    # At most one row per component of the codebook.
    for r in sums.groupBy("slot", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        new[r.slot, r.place] = r.total // r.n
    return new.reshape(codebook.shape)


def _errors(codebook: np.ndarray):
    places, _, size = codebook.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _components(batch.column("components"), places * size).reshape(-1, places, size)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, places)
            error = ((parts - codebook[np.arange(places), code]) ** 2).sum((1, 2)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), batch.column("code"),
                                              pa.array(error)], names=["vec_id", "label", "code", "error"])
    return run


def whole_vectors(vectors: DataFrame, places: int) -> DataFrame:
    """(vec_id, label, components): the vectors that can be coded, with components in whole steps of 1 / SCALE.

    Vectors that are null or hold a null or non-finite component are left out,
    as are those of another length than most vectors have.
    """
    x = F.col("embedding")
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    # One row per length; a length of most vectors folds into one row per task.
    lengths = vectors.where(usable).groupBy(F.size(x).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    length = usual.length if usual else 0
    if length % places:
        raise ValueError(f"vectors of {length} components cannot be cut into {places} equal parts")
    components = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    inside = F.forall("components", lambda v: F.abs(v) <= LARGEST)
    checked = F.when(inside, F.col("components").cast("array<int>")).otherwise(
        F.raise_error(F.lit(f"a component is larger than {LARGEST // SCALE}")).cast("array<int>"))
    return (vectors.where(usable & (F.size(x) == length))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                    components.alias("components")).withColumn("components", checked))


def train_codes(vectors: DataFrame, places: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, label, code, error) per vector, codebooks as (part position, entry, component)).

    ``vectors`` has vec_id, embedding (array of floats) and label.  Codebooks
    start as the parts of the ``entries`` vectors of least vec_id (equal ids by
    their components, null ids last; fewer vectors give fewer entries) and move
    ``rounds`` times.  ``code`` has one byte per part, ``error`` is the squared
    distance in steps of 1 / 256.  Repeated vectors are coded like any other;
    other columns are ignored.  An empty table gives empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part, so at most 256 entries")
    whole = whole_vectors(vectors, places)
    start = whole.orderBy(F.col("vec_id").asc_nulls_last(), "components").select("components").limit(entries).collect()
    if not start or not start[0].components:
        none = whole.select("vec_id", "label", F.lit(b"\0" * places).alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((places, min(len(start), entries), 0), dtype=np.int64)
    first = np.array([r.components for r in start], dtype=np.float64)
    history = [first.reshape(len(first), places, -1).transpose(1, 0, 2)]
    state = whole.select("*", *(F.lit(None).cast("binary").alias(c) for c in ("code", "bound", "stamp")))
    for _ in range(rounds):
        state = stored(map_batches(state, _scan(np.stack(history)), _STATE), "vector-codes")
        history.append(_moved(state, history[-1]))
    final = map_batches(state, _scan(np.stack(history)), _STATE)
    coded = map_batches(final.select("vec_id", "label", "components", "code"), _errors(history[-1]),
                        "vec_id long, label int, code binary, error long")
    return stored(coded, "coded-vectors"), history[-1].astype(np.int64)


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``: the error summed over all vectors of the same label; null is a label too."""
    totals = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    side = totals.withColumnRenamed("label", "of_label")
    if side.count() <= BROADCAST_ROWS:
        side = F.broadcast(side)
    return coded.join(side, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
