"""The full build counts the rows of a table while it writes them."""

from __future__ import annotations

from claimlens.config import DEFAULT, DEFAULT_AS_OF
from claimlens.plans.refresh import Refresh
from claimlens.session import run_folder
from claimlens.sources import RawTables


def test_a_published_table_is_not_read_to_count_its_rows(spark, small_root, monkeypatch):
    run = Refresh(spark, RawTables(spark, small_root), run_folder(spark, "counts-test"), DEFAULT_AS_OF, DEFAULT)
    monkeypatch.setattr(Refresh, "read", lambda *_: 1 / 0)
    rows = spark.range(1000).selectExpr("id % 7 AS k", "CASE WHEN id % 3 = 0 THEN id END AS v")
    run.publish("GOLD", "rows", lambda: rows)
    run.publish("GOLD", "sorted", lambda: rows.distinct().orderBy("k"))
    run.publish("GOLD", "groups", lambda: rows.groupBy("k").count())
    run.publish("GOLD", "nothing", lambda: rows.groupBy("k").count().where("k > 7"))
    run.publish("GOLD", "never", lambda: rows.where("false"))
    counts = {r.table_name: r.row_count for r in run.report().collect()}
    assert counts == {"rows": 1000, "sorted": rows.distinct().count(), "groups": 7, "nothing": 0, "never": 0}
    assert counts == {name: spark.read.parquet(path).count() for name, path in run.done.items()}
