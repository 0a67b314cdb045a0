"""Investigation packages against a plain merge of groups, and numbering of groups that fill several partitions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from claimlens.operators import cases
from claimlens.operators.ranking import number_in_groups


def _merged(people, groups):
    """Least member of everything reachable from each person, by merging overlapping sets."""
    sets = {p: {p} for p in people}
    for group in groups:
        whole = set().union(*(sets[p] for p in group)) if group else set()
        for p in whole:
            sets[p] = whole
    return {p: min(s) for p, s in sets.items()}


def test_packages_join_identity_and_device_rings(spark):
    # Claimants, reasons and cases below are made up for the test.
    people = {f"A{i}": ("REFER_TO_SIU", "CRITICAL") if i % 3 else ("MANUAL_REVIEW", "HIGH") for i in range(9)}
    people |= {"M1": ("MONITOR", "MEDIUM")}
    referrals = spark.createDataFrame([(p, tier, ["ROUND_AMOUNT", p[:1] + "X"], act) for p, (act, tier) in people.items()],
                                      "app_id string, risk_tier string, reasons array<string>, action string")
    # M1 is not referred, so it must not tie A7 and A8 together through two different rings.
    by_identity = {"A0": "r0", "A1": "r0", "A2": "r2", "A3": "r3", "A7": "r7", "M1": "r7"}
    by_device = {"A1": "r0", "A2": "r0", "A3": "r9", "A4": "r9", "A8": "r8", "M1": "r8"}
    rings = [spark.createDataFrame(list(r.items()), "app_id string, ring_id string") for r in (by_identity, by_device)]
    members = cases.package_members(referrals, *rings).checkpoint()
    groups = defaultdict(list)
    referred = [p for p, (act, _) in people.items() if act != "MONITOR"]
    for kind, ring in enumerate((by_identity, by_device)):
        for p, r in ring.items():
            if p in referred:
                groups[kind, r].append(p)
    assert {r.app_id: r.package_id for r in members.collect()} == _merged(referred, groups.values())

    scores = spark.createDataFrame([("A0", 10), ("A1", None), ("A2", 5)], "app_id string, total_claimed_amount int") \
        .withColumn("total_claimed_amount", F.col("total_claimed_amount").cast("decimal(28,2)"))
    known = spark.createDataFrame([(" a0 ", None), ("A0", None), ("A1", "CONFIRMED_FRAUD"), ("A1", "CONFIRMED_FRAUD"),
                                   ("A2", "CLEARED"), ("M1", None)], "app_id string, outcome string")
    found = {r.package_id: r for r in cases.case_packages(members, referrals, scores, known).collect()}
    assert tuple(found["A0"])[1:] == (3, 2, 15, ["AX", "ROUND_AMOUNT"], 2, 1)
    assert found["A5"].total_claimed_amount is None and found["A5"].claimants == 1
    assert sum(r.claimants for r in found.values()) == len(referred)


def test_numbers_run_on_over_partitions(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [("busy", start + dt.timedelta(seconds=(i * 7919) % 5000)) for i in range(5000)] + [("quiet", start), (None, start)]
    df = spark.createDataFrame(rows, "who string, at timestamp_ntz").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = number_in_groups(df, "who", [F.col("at").asc()], "at").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    busy = sorted((r.seq, r["at"], r.previous_value) for r in out if r.who == "busy")
    times = sorted(t for who, t in rows if who == "busy")
    assert busy == [(i + 1, t, times[i - 1] if i else None) for i, t in enumerate(times)]
    assert [(r.seq, r.previous_value) for r in out if r.who == "quiet"] == [(1, None)] and len(out) == 5001
