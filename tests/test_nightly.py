"""The nightly load: the same tables however files are dealt to runs, also after a stopped run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens.plans import nightly
from claimlens.session import run_folder
from tests.compare import assert_same, duck
from tests.conftest import data_root

DAYS_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS activity_date, count(DISTINCT value) AS lines, count(DISTINCT app_id) AS claimants
FROM ({nightly.staged_lines_sql('web_logs')}) WHERE log_json IS NOT NULL GROUP BY 1
"""


def test_any_dealing_of_files_gives_the_same_tables(spark, monkeypatch):
    root = data_root("sf0.001")
    logs = spark.read.parquet(f"{root}/web_logs.parquet")
    warehouse = run_folder(spark, "nightly-test")
    for turn in (2, 0):  # files arrive in no order, so copies are loaded before the lines they repeat
        nightly.load_log_lines(logs.where(F.pmod(F.xxhash64("file_name"), F.lit(3)) == turn), warehouse)
    with monkeypatch.context() as stopped:
        stopped.setattr(nightly, "append_commits", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.load_log_lines(logs, warehouse)
    nightly.load_log_lines(logs, warehouse)
    assert_same(nightly.load_report(spark, warehouse), duck(root), nightly.NIGHTLY_LOG_LOAD_SQL)
    assert_same(nightly.activity_days(spark, warehouse), duck(root), DAYS_SQL)
    staged = nightly.staged_lines(spark, warehouse)
    assert staged.count() == nightly.load_report(spark, warehouse).agg(F.sum("staged_lines")).first()[0]
