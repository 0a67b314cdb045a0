"""The corpus pipeline and its stages on made-up rows, also with null or repeated doc_ids."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def test_contaminated_rows_without_id_go(spark, tmp_path):
    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, PASSAGE, "s"), (None, "clean", "s"), (1, PASSAGE, "s"), (1, "clean too", "s")], SCHEMA)
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == ["clean", "clean too"] and kept.columns == docs.columns


def test_one_of_several_repeated_rows_stays(spark):
    other = " ".join(reversed(PASSAGE.split()))
    docs = spark.createDataFrame([(None, PASSAGE, "s"), (7, PASSAGE, "s"), (7, PASSAGE, "s"), (9, PASSAGE, "s"),
                                  (None, other, "s"), (None, other, "s")], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == {(7, PASSAGE, "s"): 1, (None, other, "s"): 1}


def test_mixing_counts_repeated_rows_once_each(spark):
    docs = spark.createDataFrame([(7, "same", "s")] * 3 + [(None, "x", "s")], SCHEMA)
    assert corpus_pipeline.mix(spark, docs, "").count() == 4


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """A data root of invented texts; "vilest" and "foulest" stand for toxic words.  Columns bear names that stages might use."""
    rng = random.Random(4)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "re") for b in ("ba", "do", "fi", "gu", "te", "zo", "sh")]
    texts = {i: rng.choices(words, k=60) + (["vilest", "foulest"] if i % 5 == 0 else []) for i in range(600)}
    for text in texts.values():
        rng.shuffle(text)
    rows = [(i, " ".join(text), f"s{i % 3}", i, "kept") for i, text in texts.items()]
    rows += [(1000 + i, rows[i][1] + " end", "s1", i, "kept") for i in range(1, 5)]  # near copies
    rows += [(2000, f"{rows[1][1][:80]} {PASSAGE} {rows[2][1][:80]}", "s1", 0, "kept"), (2001, None, None, 0, "kept")]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, f"{SCHEMA}, uses int, row_key string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)], "doc_id long, quality int, toxic int") \
         .write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_toxic_documents_go(spark, made):
    docs = spark.read.parquet(f"{made}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, made)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert sum(i % 5 == 0 for i in ids if i < 600) <= 6 and sum(i % 5 != 0 for i in ids if i < 600) >= 475


def test_every_stage_takes_effect(spark, made):
    got = corpus_pipeline.run(spark, made).collect()
    uses = Counter(r.doc_id for r in got)
    assert 2000 not in uses and 2001 in uses and not any(1000 + i in uses for i in range(1, 5))
    assert all(i in uses for i in range(1, 5)) and 475 <= sum(i < 600 for i in uses) <= 486
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_mixing_keeps_columns_of_any_name(spark, made):
    docs = spark.read.parquet(f"{made}/documents.parquet")
    mixed = corpus_pipeline.mix(spark, docs, made)
    assert mixed.columns == docs.columns and {r.row_key for r in mixed.collect()} == {"kept"} and mixed.count() >= docs.count()
