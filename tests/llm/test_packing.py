"""Cuts against an exhaustive search, and packed ids against those of whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimlens.llm import packing

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _price(ends, costs, size):
    at, total = 0, 0
    for end in ends:
        length = end - at
        assert 0 < length <= size
        total += size - length + costs[end]
        at = end
    return total


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_the_cheapest(seed):
    rng = random.Random(seed)
    places = [0]
    while len(places) < 14:
        places.append(places[-1] + rng.randint(1, 9))
    costs = {p: rng.choice([0, 0, 2, 5]) for p in places}
    best = {0: 0}
    for q in places[1:]:
        best[q] = costs[q] + min(best[p] + 16 - q + p for p in places if 0 < q - p <= 16)
    found = packing.cuts(np.array(places), np.array([costs[p] for p in places]), 16)
    assert found[-1] == places[-1] and _price(found, costs, 16) == best[places[-1]]


def test_pieces_hold_every_id_once(spark, monkeypatch):
    # Made-up texts: sentences, odd spacing and letters, special tokens, a long word, a long text, repeated and missing ids.
    rng = random.Random(3)
    words = ["Lorem", "ipsum,", "dolor's", "SIT", "amet%%%", "12345", "é́té", "J̌", "a'b", "%'s", "<|endoftext|>", "日本語", "x≮y"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) + rng.choice([".", "!\n", "  "]) for _ in range(200)]
    texts += [None, "", " \t\n ", "z" * 30_000, "\n".join(rng.choices(words, k=20_000))]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (7, texts[7], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int").coalesce(1)
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 5000)
    got = packing.pack_documents(table, MODEL, size=256, end_id=1).collect()
    tokenizer = Tokenizer.from_file(MODEL)
    wanted = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t, _ in rows]
    at, document = 0, []
    assert sum(r.length for r in got) == sum(map(len, wanted))
    for r in got:  # pieces come in the order of their documents
        assert r.start == len(document) and r.doc_tokens == len(wanted[at]) and r.doc_id == rows[at][0]
        document += np.frombuffer(r.ids, dtype="<u4").tolist()
        if len(document) == r.doc_tokens:
            assert document == wanted[at]
            at, document = at + 1, []
    assert at == len(rows)
    sequences = {}
    for r in got:
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) > 0.97 * 256 * len(sequences)


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
