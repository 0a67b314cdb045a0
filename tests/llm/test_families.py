"""Sets of word n-grams that share common passages only are not compared with each other."""

import os
import random

from claimlens.llm import ngram_join
from claimlens.session import checkpoint_root


def test_common_passages_cost_no_extra_rounds(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TREE_SETS", 5)
    # Made-up texts: each is six passages out of sixty, in an order of its own; the last repeats one of them with a word more.
    rng = random.Random(3)
    passages = [" ".join(f"p{p}w{w}" for w in range(10)) for p in range(60)]
    texts = [" ".join(rng.sample(passages, 6)) for _ in range(60)]
    texts.append(texts[7] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def rounds():
        return sum(name.startswith("tree-links") for name in os.listdir(checkpoint_root(spark)))

    before = rounds()
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, 80, 5).collect()}
    assert got == {i: 7 if i == 60 else i for i in range(61)}
    assert rounds() - before == 1
