"""Vector codes against plain integer arithmetic that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from claimlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain(rows, places, entries, rounds):
    kept = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    size = len(next(iter(kept.values()))) // places
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(places)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(places)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    for turn in range(rounds + 1):
        codes = {i: [nearest(parts[p], books[p]) for p in range(places)] for i, parts in cut.items()}
        if turn < rounds:
            for p in range(places):
                for k in range(len(books[p])):
                    own = [cut[i][p] for i in cut if codes[i][p][1] == k]
                    if own:
                        books[p][k] = tuple(sum(x) // len(own) for x in zip(*own))
    return {i: (bytes(k for _, k in c), sum(d for d, _ in c)) for i, c in codes.items()}, books


@pytest.mark.parametrize("count,entries,rounds", [(400, 8, 2), (300, 16, 5), (5, 64, 2)])
def test_codes_equal_full_comparison(spark, count, entries, rounds):
    rng = random.Random(count)
    # Coarse values give many ties and repeated vectors.
    rows = [(7 * i % 1009, [rng.randint(-9, 9) / rng.choice([256, 64]) for _ in range(8)], i % 3 or None, "x") for i in range(count)]
    rows += [(2000, None, 1, "x"), (2001, [1.0, None] * 4, 1, "x"), (2002, [math.nan] * 8, 1, "x"), (2003, [math.inf] * 8, 1, "x")]
    coded, books = vector_codes.train_codes(spark.createDataFrame(rows, SCHEMA), places=4, entries=entries, rounds=rounds)
    codes, plain = _plain(rows, 4, entries, rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == codes
    assert books.tolist() == [[list(e) for e in b] for b in plain]
    labels = {i: label for i, _, label, _ in rows}
    sums = {}
    for i, (_, error) in codes.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    got = vector_codes.with_label_errors(coded).collect()
    assert len(got) == len(codes) and all(r.label_error == sums[r.label] for r in got)


def test_bounds_spare_comparisons_and_use_net_moves():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (16, 4)).astype(float)
    parts = centres[rng.integers(0, 16, 5000)] + rng.integers(-40, 40, (5000, 4))
    # Entries that go away and come back have no net move, however far they went.
    history = [centres, centres + 3000 * rng.random((16, 4)), centres + 1]
    code, bound, stamp = np.zeros(5000, np.uint8), np.full(5000, -np.inf, np.float32), np.zeros(5000, np.uint8)
    assert vector_codes.assign(parts, history[:1], code, bound, stamp) == 5000
    assert vector_codes.assign(parts, history, code, bound, stamp) < 500
    assert (code == ((parts[:, None] - history[2]) ** 2).sum(2).argmin(1)).all()


def test_no_vectors(spark):
    for rows in ([], [(1, None, None, None)], [(1, [], None, None)]):
        coded, _ = vector_codes.train_codes(spark.createDataFrame(rows, SCHEMA))
        assert vector_codes.with_label_errors(coded).count() == len([r for r in rows if r[1] is not None])
