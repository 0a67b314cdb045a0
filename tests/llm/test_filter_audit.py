"""Filter audits against running the filters one after the other in every order."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from claimlens.llm import filter_audit


def test_neighbour_swaps_visit_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for k in filter_audit.neighbour_swaps(n):
            order[k], order[k + 1] = order[k + 1], order[k]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(range(n))))


def _fails(i, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows)}


def test_steps_match_filters_run_in_order(spark):
    # Made-up texts on both sides of every limit, with copies, null texts, parts and labels.
    rng = random.Random(2)
    texts = [None, "", "word " * 199, "a b " * 100, " ".join(f"w{i % 100}" for i in range(200)), " ".join(f"w{i}" for i in range(200)),
             "ABC" + "x" * 97, "ABCD" + "x" * 96, "50 %", "é É # x", "one|two"]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "x") for i in range(150)] + [(None, "50 %", "en", "x")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)]
    got = filter_audit.audit_text_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string, part string"),
                                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    wanted, shapley = {}, Counter()
    fails = [(lang or "", _fails(i, text or "", rows), *marks.get(i, (False, False))) for i, text, lang, _ in rows]
    for part in {"en", "de", ""}:
        for order in itertools.permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            own = list(left)
            for step, name in enumerate(order, 1):
                gone = [f for f in left if f[1][name]]
                left = [f for f in left if not f[1][name]]
                shapley[part, name] += len(gone)
                wanted[part, "".join(order), step] = (
                    len(left), len(gone), sum(f[1][name] for f in own) - len(gone),
                    sum(f[1][name] and sum(f[1].values()) == 1 for f in own), sum(f[2] for f in gone), sum(f[3] for f in gone))
    assert {(r.part, r.filter_order, r.step): tuple(r[3:9]) for r in got} == wanted
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_text_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
