"""Malformed log lines that look whole, and identity batches that arrive late."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from claimlens.functions.parse import is_json_object, json_problem
from claimlens.operators import history


def test_text_after_the_object_makes_a_line_invalid(spark):
    # Deliberately corrupted lines, made up for the test.
    lines = ['{"a":1}', ' {"a":[1,2]} ', '{"a":1}]}', '{"a":1}][{"b":2}', '{"a":1}{"b":2}', '{"a":1},{"b":2}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = df.select("i", is_json_object(df.value).alias("ok"), json_problem(df.value).alias("why")).orderBy("i").collect()
    assert [r.ok for r in got] == [True, True, False, False, False, False]
    assert [r.why for r in got] == [None, None] + ["UNPARSABLE"] * 4


def test_a_batch_that_arrives_after_a_later_one_is_not_passed_over(spark):
    table = tempfile.mkdtemp(prefix="history-") + "/versions"
    rows = [("A", f"{n} Main St", "Town", n, dt.datetime(2026, 1, n)) for n in (1, 2, 3, 4)]
    batches = spark.createDataFrame(
        rows, "app_id string, street_address string, city string, batch_no int, batch_at timestamp_ntz")

    def step(state, batch, batch_no, batch_at):
        return history.apply_address_batch(state, batch, batch_at)

    def run(df):
        times = df.select("batch_no", "batch_at").distinct()
        columns = ["app_id", "street_address", "city", "valid_from", "valid_to", "is_current"]
        return history.run_versions(spark, table, df.drop("batch_at"), times, step, columns)

    run(batches.where("batch_no != 3"))
    run(batches.where("batch_no != 3"))
    with pytest.raises(ValueError, match="batch 3 arrived after batch 4"):
        run(batches)
