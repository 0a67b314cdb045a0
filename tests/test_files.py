"""Delivered-file readers round-trip the raw tables exactly, and publish names results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimlens.plans.layers import Layers
from claimlens.sources import files
from claimlens.sources.tables import IDENTITY_COLUMNS, LEDGER_COLUMNS
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def raw(spark):
    return Layers(spark, data_root("odd")).raw


def _write_csv(df, columns, folder):
    df.select(*columns).write.option("header", True).option("escape", '"').option("quoteAll", True) \
      .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)


def test_csv_extracts_round_trip(spark, raw):
    folder = tempfile.mkdtemp()
    _write_csv(raw.identities, IDENTITY_COLUMNS, f"{folder}/identities")
    _write_csv(raw.ledger, LEDGER_COLUMNS, f"{folder}/ledger")
    back_i = files.read_identities_csv(spark, f"{folder}/identities")
    back_l = files.read_ledger_csv(spark, f"{folder}/ledger")
    assert spark_rows(back_i, list(IDENTITY_COLUMNS)) == spark_rows(raw.identities, list(IDENTITY_COLUMNS))
    assert spark_rows(back_l, list(LEDGER_COLUMNS)) == spark_rows(raw.ledger, list(LEDGER_COLUMNS))


def test_log_files_keep_line_order_and_text(spark, raw):
    folder = tempfile.mkdtemp()
    rows = raw.web_logs.select("file_name", "line_no", "value").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    for i, (name, lines) in enumerate(sorted(by_file.items())[:5]):
        with open(os.path.join(folder, f"part-{i}.jsonl"), "w", encoding="utf-8") as fh:
            for r in sorted(lines, key=lambda r: r.line_no):
                fh.write(r.value.replace("\n", " ") + "\n")
    back = files.read_log_files(spark, folder)
    got = {(os.path.basename(r.file_name), r.line_no): r.value for r in back.collect()}
    for i, (name, lines) in enumerate(sorted(by_file.items())[:5]):
        for pos, r in enumerate(sorted(lines, key=lambda r: r.line_no), 1):
            assert got[(f"part-{i}.jsonl", pos)] == r.value.replace("\n", " ")
    assert back.where(F.col("received_at").isNull()).count() == 0


def test_publish_as_view_and_table(spark, raw):
    files.publish(raw.watchlist, "watchlist_view")
    assert spark.table("watchlist_view").count() == raw.watchlist.count()
    root = tempfile.mkdtemp()
    path = files.publish(raw.watchlist, "watchlist_gold", kind="table", root=root, layer="GOLD")
    assert path.startswith(f"{root}/GOLD/watchlist_gold-")
    assert spark.table("watchlist_gold").count() == raw.watchlist.count()
