"""Rows with null or repeated ids count as documents of their own."""

from __future__ import annotations

from claimlens.llm import credentials, substring_dedup

# Made-up texts and credentials.
PASSAGE = "one two three four five"
SECRET = 'password = "abcdefgh12345"'


def test_repeated_and_null_ids(spark):
    texts = [(1, f"a {PASSAGE}"), (1, f"b c {PASSAGE} d"), (None, "only here"), (None, f"{SECRET} z"), (2, f"é {SECRET}"), (2, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = substring_dedup.without_repeated_passages(docs, size=5).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in kept) == sorted([
        ("1", 6, 5, "a"), ("1", 8, 5, "b c d"), ("None", 2, 0, "only here"), ("None", 4, 0, f"{SECRET} z"),
        ("2", 4, 0, f"é {SECRET}"), ("2", 0, 0, "")])
    found = credentials.document_secrets(docs).collect()
    assert sorted((str(r.doc_id), r.n_assign, r.spans) for r in found) == sorted([
        ("1", 0, ""), ("1", 0, ""), ("None", 0, ""), ("None", 1, "assign:0:25"), ("2", 1, "assign:2:27"), ("2", 0, "")])
