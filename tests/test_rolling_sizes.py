"""A longer ledger is dealt to more tasks; all payments here are made up."""

import datetime as dt
from decimal import Decimal

from claimlens.operators import rolling


def test_running_totals_are_dealt_by_the_number_of_payments(spark, monkeypatch):
    monkeypatch.setattr(rolling, "PAYMENTS_A_TASK", 10)
    at = dt.datetime(2026, 1, 1)
    paid = spark.createDataFrame([(f"T{i:03d}", "A", at + dt.timedelta(days=i % 97), Decimal(100)) for i in range(97)],
                                 "transaction_id string, app_id string, transaction_at timestamp_ntz, amount decimal(18,2)")
    found = rolling.rolling_spend(paid)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 10), REPARTITION_BY_NUM") >= 3
    assert {r.transaction_id: (r.payments_7d, r.payments_30d) for r in found.collect()} == {
        f"T{i:03d}": (min(i + 1, 7), min(i + 1, 30)) for i in range(97)}


def test_payments_are_dealt_once_and_keep_odd_rows(spark):
    start = dt.datetime(2026, 1, 1)
    week, tick = dt.timedelta(days=7), dt.timedelta(microseconds=1)
    rows = [("T1", "A", start, Decimal(6000)), ("T1", "A", start, Decimal(6000)), ("T2", "A", start + week - tick, None),
            ("T3", "A", start + week, Decimal(-50)), ("T4", "A", start + dt.timedelta(days=30), Decimal(10)),
            (None, "A", start + dt.timedelta(days=29, hours=23), Decimal(5000)), ("T5", "A", None, Decimal(70)),
            ("T6", None, start, Decimal(80)), ("T7", "B", start, None)]
    paid = spark.createDataFrame(rows, "transaction_id string, app_id string, transaction_at timestamp_ntz, amount decimal(18,2)")
    found = rolling.rolling_spend(paid)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()

    def sums(row, days):
        _, who, at, _ = row
        if who is None or at is None:
            return None, None, None
        seen = [r[3] for r in rows if r[1] == who and r[2] is not None and at - dt.timedelta(days=days) < r[2] <= at]
        paid_in = [a for a in seen if a is not None]
        return len(seen), sum(paid_in, Decimal(0)), sum(5000 <= a < 10000 for a in paid_in)

    expected = [(*r, *sums(r, 7), *sums(r, 30)) for r in rows]
    assert sorted(map(repr, (tuple(Decimal(v) if isinstance(v, Decimal) else v for v in r) for r in found.collect()))) == \
        sorted(map(repr, (tuple(v.quantize(Decimal("0.01")) if isinstance(v, Decimal) else v for v in r) for r in expected)))
