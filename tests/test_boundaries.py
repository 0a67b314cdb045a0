"""Hand-built rows on both sides of every rule threshold, with nulls and the odd cases kept on purpose.

All identities, payments and log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from claimlens.operators import fusion, history, marts, quality, scoring, staging
from claimlens.operators.scoring import risk_tier
from claimlens.sources.bronze import log_quarantine
from claimlens.sources.tables import IDENTITY_COLUMNS, LEDGER_COLUMNS

ID_SCHEMA = ", ".join(f"{c} string" for c in IDENTITY_COLUMNS)
LEDGER_SCHEMA = ", ".join(f"{c} string" for c in LEDGER_COLUMNS)
LOG_SCHEMA = "file_name string, line_no bigint, received_at timestamp_ntz, value string"
AS_OF = dt.datetime(2026, 3, 6)


def ident(app, name="Ada Lee", sin="123-456-789", address="1 Main St", postal="A1A 1A1", credit="700"):
    return (app, name, sin, address, "Town", postal, "40", "Nurse", "416-555-0100", "MOBILE", "VERIFIED",
            "2024-01-01", credit)


def pay(txn, app, amount="100.00", when="2026-01-10 10:00:00", cat="Pharmacy", mcc="5912", mode="TAP"):
    return (txn, app, when, amount, "Shop", cat, mcc, mode, "COMPLETED")


def line(n, app, ip="1.1.1.1", browser="Chrome", dwell=60, when="2026-01-10T10:00:00", proxy=False, **extra):
    rec = {"session_id": f"SESS-{n}", "app_id": app, "device_id": "DEV-1", "browser": browser,
           "seconds_on_page": dwell, "ip_address": ip, "proxy_detected": proxy, "event_time": when,
           "request_path": "/x", "response_code": 200, **extra}
    return ("f.jsonl", n, dt.datetime(2026, 1, 10, 12), json.dumps(rec))


@pytest.fixture
def make(spark):
    def build(rows, schema):
        return spark.createDataFrame(rows, schema)
    return build


def test_identity_rules(make):
    rows = [ident("A1", credit="499"), ident("A2", credit="500", sin="111-222-333"), ident("A3", credit=None,
            sin="111222333"), ident("A4", name="Ada", sin=None), ident("A5", name="Ada May Lee", sin=None),
            ident("A6", name=" Ada Lee", sin="9")]
    out = {r.app_id: r for r in staging.stage_identities(make(rows, ID_SCHEMA)).collect()}
    assert [out[a].is_low_credit_risk for a in ("A1", "A2", "A3")] == [True, False, None]
    assert (out["A4"].first_name, out["A4"].last_name) == ("Ada", "")
    assert (out["A5"].first_name, out["A5"].last_name) == ("Ada", "May")
    assert (out["A6"].first_name, out["A6"].last_name) == ("", "Ada")
    assert not out["A2"].is_duplicate_sin_risk and not out["A3"].is_duplicate_sin_risk
    assert out["A4"].is_duplicate_sin_risk and out["A5"].is_duplicate_sin_risk


def test_address_counts_rows_and_claimants(make):
    rows = ([ident("B1", address="2 Elm St"), ident("B2", address="2 Elm St")]
            + [ident(f"C{i}", address="3 Oak St") for i in range(3)]
            + [ident("D1", address="4 Ash St")] * 3)
    out = {r.app_id: r for r in fusion.address_clusters(staging.stage_identities(make(rows, ID_SCHEMA))).collect()}
    assert not out["B1"].is_high_occupancy_risk and not out["B1"].is_address_risk
    assert out["C0"].is_high_occupancy_risk and out["C0"].is_address_risk
    assert out["D1"].is_high_occupancy_risk and not out["D1"].is_address_risk


def test_ledger_rules(make):
    rows = [pay("T1", "P1", "500.00"), pay("T2", "P1", "600.00"), pay("T3", "P1", "600.01"), pay("T4", "P1", None),
            pay("T5", "P2", mode=" manual_key_in ", mcc="'7549'"), pay("T6", "P2", mode=None, mcc=None)]
    out = {r.transaction_id: r for r in staging.stage_ledger(make(rows, LEDGER_SCHEMA)).collect()}
    assert [out[t].is_suspicious_round_amount for t in ("T1", "T2", "T3", "T4")] == [False, True, False, None]
    assert (out["T5"].is_manual_entry_risk, out["T5"].is_high_risk_mcc) == (True, True)
    assert (out["T6"].is_manual_entry_risk, out["T6"].is_high_risk_mcc) == (False, False)


def test_daily_spend_boundary(make):
    rows = [pay("T1", "P1", "6000.00"), pay("T2", "P1", "4000.00"),
            pay("T3", "P2", "6000.00"), pay("T4", "P2", "4000.01"),
            pay("T5", "P3", "6000.00", when="2026-01-10 23:59:59"), pay("T6", "P3", "4000.01", when="2026-01-11 00:00:00")]
    out = {r.transaction_id: r.is_daily_velocity_risk for r in staging.stage_ledger(make(rows, LEDGER_SCHEMA)).collect()}
    assert out == {"T1": False, "T2": False, "T3": True, "T4": True, "T5": False, "T6": False}


def test_log_parsing_and_bad_lines(make):
    rows = [line(1, "L1", when="2026-01-01T00:00:00"), line(2, "L1", when="1767225600"), line(3, "L1", when="soon"),
            ("f.jsonl", 4, dt.datetime(2026, 1, 10), "{bad")]
    out = {r.session_id: r for r in staging.stage_logs(make(rows, LOG_SCHEMA)).collect()}
    assert out["SESS-1"].event_timestamp == out["SESS-2"].event_timestamp == dt.datetime(2026, 1, 1)
    assert out["SESS-3"].event_timestamp is None
    nulls = [r for r in staging.stage_logs(make(rows, LOG_SCHEMA)).collect() if r.log_json is None]
    assert len(nulls) == 1 and all(v is None for v in nulls[0])
    assert [r.reason for r in log_quarantine(make(rows, LOG_SCHEMA)).collect()] == ["UNPARSABLE"]


def test_device_rules(make):
    at = AS_OF - dt.timedelta(days=1)
    iso = "%Y-%m-%dT%H:%M:%S"
    rows = [line(1, "X", ip="9.9.9.1", dwell=4), line(2, "X", ip="9.9.9.2", dwell=5),
            line(3, "X", ip="9.9.9.3", dwell=-99), line(4, "X", ip="9.9.9.4", dwell=None),
            line(5, "K1", ip="8.8.8.8", when=at.strftime(iso)),
            line(6, "K2", ip="8.8.8.8", when=(at - dt.timedelta(seconds=1)).strftime(iso)),
            line(7, "K3", ip="8.8.8.8", when=(AS_OF + dt.timedelta(days=3)).strftime(iso))]
    rows += [line(10 + i, f"R{i}", ip="7.7.7.7", when=at.strftime(iso)) for i in range(4)]
    rows += [line(20 + i, f"S{i}", ip="6.6.6.6", when=at.strftime(iso)) for i in range(3)]
    rows += [line(30 + i, f"M{i}", ip="5.5.5.5", browser="Edge") for i in range(6)]
    rows += [line(40 + i, f"N{i}", ip="5.5.5.6", browser="Edge") for i in range(5)]
    out = {r.ip_address: r for r in fusion.device_attribution(staging.stage_logs(make(rows, LOG_SCHEMA)), AS_OF).collect()}
    assert [out[f"9.9.9.{i}"].bot_flag for i in range(1, 5)] == [1, 0, 1, 0]
    assert out["8.8.8.8"].apps_in_last_24h == 2
    assert (out["7.7.7.7"].is_velocity_risk, out["6.6.6.6"].is_velocity_risk) == (True, False)
    assert out["5.5.5.6"].apps_in_last_24h is None and not out["5.5.5.6"].is_velocity_risk
    assert (out["5.5.5.5"].is_device_mill_risk, out["5.5.5.6"].is_device_mill_risk) == (True, False)


def test_collusion_ratio(make):
    def group(cat, rounds, total):
        return [pay(f"{cat}{i}", "Q", "700.00" if i < rounds else "701.50", cat=cat, mcc="1111") for i in range(total)]
    rows = group("A", 2, 8) + group("B", 2, 7) + group("C", 5, 5)
    out = {r.merchant_category: r.is_merchant_collusion_risk
           for r in fusion.merchant_integrity(staging.stage_ledger(make(rows, LEDGER_SCHEMA))).collect()}
    assert out == {"A": False, "B": True, "C": False}


def test_tiers(spark):
    df = spark.createDataFrame([(v,) for v in (4, 5, 9, 10, 14, 15)], "t int")
    assert [r[0] for r in df.select(risk_tier(F.col("t"))).collect()] == \
        ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL"]


def _scores(spark, rows):
    return spark.createDataFrame(rows, "app_id string, total_claimed_amount decimal(28,2), ip_address string, "
                                       "browser string, digital_risk_score int, financial_risk_score int, "
                                       "provider_risk_score int, total_risk_score int, risk_tier string")


def test_provider_status_thresholds(spark, make):
    def case(cat, claimants, amount):
        return [pay(f"{cat}{i}", f"{cat}-{i}", cat=cat, mcc="1") for i in range(claimants)], \
               [(f"{cat}-{i}", decimal.Decimal(amount), None, None, 5, 5, 5, 15, "CRITICAL") for i in range(claimants)]
    ledger_rows, score_rows = [], []
    for cat, n, amount in (("H5", 5, "1.00"), ("H6", 6, "1.00"), ("H15", 15, "1.00"), ("H16", 16, "1.00"),
                           ("E1", 1, "100000.00"), ("E2", 1, "100000.01"), ("E3", 1, "500000.00"),
                           ("E4", 1, "500000.01")):
        lr, sr = case(cat, n, amount)
        ledger_rows += lr
        score_rows += sr
    out = {r.provider_name: r.provider_status for r in marts.provider_status(
        staging.stage_ledger(make(ledger_rows, LEDGER_SCHEMA)), _scores(spark, score_rows), AS_OF).collect()}
    assert out == {"H5": "ACTIVE", "H6": "UNDER_INVESTIGATION", "H15": "UNDER_INVESTIGATION",
                   "H16": "CRITICAL_WATCHLIST", "E1": "ACTIVE", "E2": "UNDER_INVESTIGATION",
                   "E3": "UNDER_INVESTIGATION", "E4": "CRITICAL_WATCHLIST"}


def test_velocity_thresholds(spark, make):
    days = {"2026-01-01": (6, 5), "2026-01-02": (2, 1), "2026-01-03": (3, 1)}
    logs, scores = [], []
    n = 0
    for day, (claimants, ips) in days.items():
        for i in range(claimants):
            app = f"{day}-{i}"
            logs.append(line(n, app, when=f"{day}T10:00:00"))
            n += 1
            scores.append((app, "1.00", f"10.0.{day[-1]}.{i % ips}", "Chrome", 5, 5, 5, 15, "CRITICAL"))
    for i in range(51):
        app = f"bot-{i}"
        logs.append(line(n, app, when="2026-01-05T10:00:00"))
        n += 1
        scores.append((app, "1.00", f"10.9.0.{i}", "Python-Requests", 5, 5, 5, 15, "CRITICAL"))
    for i in range(50):
        app = f"calm-{i}"
        logs.append(line(n, app, when="2026-01-06T10:00:00"))
        n += 1
        scores.append((app, "1.00", f"10.8.0.{i}", "Python-Requests", 5, 5, 5, 15, "CRITICAL"))
    logs.append(line(n, "noip", when="2026-01-07T10:00:00"))
    scores.append(("noip", "1.00", None, "Chrome", 5, 5, 5, 15, "CRITICAL"))
    sc = spark.createDataFrame(scores, "app_id string, total_claimed_amount string, ip_address string, browser string, "
                                       "digital_risk_score int, financial_risk_score int, provider_risk_score int, "
                                       "total_risk_score int, risk_tier string") \
              .withColumn("total_claimed_amount", F.col("total_claimed_amount").cast("decimal(28,2)"))
    out = {str(r.activity_date): (r.threat_level, r.velocity_score)
           for r in marts.daily_velocity(staging.stage_logs(make(logs, LOG_SCHEMA)), sc, AS_OF).collect()}
    assert out["2026-01-01"] == ("STABLE", 1.2)
    assert out["2026-01-02"] == ("ELEVATED_ACTIVITY", 2.0)
    assert out["2026-01-03"] == ("CRITICAL_BOT_ATTACK", 3.0)
    assert out["2026-01-05"][0] == "CRITICAL_BOT_ATTACK" and out["2026-01-06"][0] == "STABLE"
    assert out["2026-01-07"] == ("STABLE", None)


def test_greatest_ip_and_browser_are_separate(make):
    logs = staging.stage_logs(make([line(1, "G", ip="9.0.0.1", browser="Python-Requests"),
                                    line(2, "G", ip="10.0.0.1", browser="Safari")], LOG_SCHEMA))
    ledger = staging.stage_ledger(make([pay("T1", "G")], LEDGER_SCHEMA))
    r = marts.claimant_risk(scoring.score_claimants(ledger, logs)).first()
    assert (r.ip_address, r.browser, r.is_bot_tool) == ("9.0.0.1", "Safari", 0)


def test_lifetime_totals_repeat_in_marts(make):
    ledger = staging.stage_ledger(make([pay("T1", "Z", "100.00"), pay("T2", "Z", "200.00")], LEDGER_SCHEMA))
    logs = staging.stage_logs(make([line(i, "Z") for i in range(3)], LOG_SCHEMA))
    scores = scoring.score_claimants(ledger, logs)
    assert scores.first().total_claimed_amount == 300
    assert marts.provider_status(ledger, scores, AS_OF).first().total_exposure_dollars == 600
    assert marts.daily_velocity(logs, scores, AS_OF).first().daily_exposure == 300
    fe = marts.fraud_exposure(ledger, logs, scores).first()
    assert (fe.critical_incident_count, fe.critical_dollars_at_risk) == (5, 1500)
    fa = marts.fraud_exposure(ledger, logs, scores, exposure="attributed").first()
    assert fa.critical_dollars_at_risk == 300


def test_ghost_claim_gives_two_rows_unless_merged(make):
    idents = staging.stage_identities(make([ident("I1")], ID_SCHEMA))
    ledger = staging.stage_ledger(make([pay("T1", "GH"), pay("T2", "I1")], LEDGER_SCHEMA))
    logs = staging.stage_logs(make([line(1, "GH")], LOG_SCHEMA))
    rows = sorted((r.app_id, r.profile_integrity_status) for r in fusion.link_profiles(idents, logs, ledger).collect())
    assert rows == [("GH", "GHOST_CLAIM"), ("GH", "LOG_ONLY"), ("I1", "COMPLETE_PROFILE")]
    merged = sorted((r.app_id, r.profile_integrity_status, r.total_log_events)
                    for r in fusion.link_profiles(idents, logs, ledger, merge_orphans=True).collect())
    assert merged == [("GH", "GHOST_CLAIM", 1), ("I1", "COMPLETE_PROFILE", None)]


def test_big_payment_boundary(make):
    idents = staging.stage_identities(make([ident("I1"), ident("I2", address="9 Far Rd")], ID_SCHEMA))
    ledger = staging.stage_ledger(make([pay("T1", "I1", "2000.00"), pay("T2", "I2", "2000.01")], LEDGER_SCHEMA))
    logs = staging.stage_logs(make([line(1, "I1")], LOG_SCHEMA))
    out = {r.app_id: r.is_any_risk_flagged for r in fusion.link_profiles(idents, logs, ledger).collect()}
    assert out == {"I1": False, "I2": True}


def test_null_code_and_colliding_keys(spark, make):
    ledger = staging.stage_ledger(make([pay("T1", "N", mcc=None), pay("T2", "K1", cat="A1", mcc="23"),
                                        pay("T3", "K2", cat="A", mcc="123")], LEDGER_SCHEMA))
    assert fusion.merchant_integrity(ledger).where(F.col("transaction_id") == "T1").count() == 0
    scores = scoring.score_claimants(ledger, staging.stage_logs(make([line(1, "N")], LOG_SCHEMA)))
    status = marts.provider_status(ledger, scores, AS_OF)
    null_row = status.where(F.col("mcc_code").isNull()).first()
    assert null_row.provider_key is None and null_row.provider_status == "ACTIVE"
    assert (null_row.high_risk_claimant_count, null_row.total_exposure_dollars, null_row.provider_risk_index) == (0, 0, 0.0)
    assert quality.check_not_null(status, "provider_key", "provider_name").count() == 1
    assert [r.n_rows for r in quality.check_unique(status, "provider_key").collect()] == [2]


def test_snapshot_rules(spark):
    schema = "batch_no int, batch_at timestamp_ntz, " + ID_SCHEMA

    def batch(no, day, rows):
        return [(no, dt.datetime(2026, 1, day), *ident(app, address=addr)[:4], city, *ident(app)[5:8], phone,
                 *ident(app)[9:]) for app, addr, city, phone in rows]

    b1 = batch(1, 1, [("H1", "1 A St", "X", "1"), ("H2", "2 B St", "Y", "1"), ("H3", "3 C St", "Z", "1"),
                      ("H4", "4 D St", "W", "1")])
    b2 = batch(2, 2, [("H1", "1 A St", "X2", "1"), ("H2", "2 B St", None, "1"), ("H3", "3 C St", "Z", "2"),
                      ("H5", "5 E St", "V", "1")])
    ext = spark.createDataFrame(b1 + b2, schema)
    table = tempfile.mkdtemp() + "/h"
    versions, _ = history.identity_snapshot(spark, ext, table)
    rows = {}
    for r in versions.collect():
        rows.setdefault(r.app_id, []).append((r.city, r.valid_to is None))
    assert sorted(rows["H1"]) == [("X", False), ("X2", True)]
    assert set(rows["H2"]) == {(None, True), ("Y", False)}
    assert rows["H3"] == [("Z", True)] and rows["H4"] == [("W", True)] and rows["H5"] == [("V", True)]
    again = spark.createDataFrame(b1 + b2 + [(3, dt.datetime(2026, 1, 3), *r[2:]) for r in b2], schema)
    versions3, _ = history.identity_snapshot(spark, again, table)
    assert sorted(map(tuple, versions3.drop("valid_from", "valid_to").collect()), key=repr) == \
        sorted(map(tuple, versions.drop("valid_from", "valid_to").collect()), key=repr)
