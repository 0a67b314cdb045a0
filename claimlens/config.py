"""Thresholds and fixed parameters of the fraud rules, kept in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Default "now" of a run: look-backs and audit stamps use it instead of the clock,
# so that a rerun over the same data gives the same tables.
DEFAULT_AS_OF = dt.datetime(2026, 3, 6, 0, 0, 0)

# The first identity extract carries no batch columns; it is landed as batch 1 at this time.
FIRST_BATCH_NO = 1
FIRST_BATCH_AT = dt.datetime(2026, 1, 5, 0, 0, 0)

# Merchant category codes treated as high risk: towing, legal services, cash advance.
HIGH_RISK_MCC = ("7549", "8111", "6011")

# Browser that marks a scripted client in the gold claimant table.
SCRIPTED_BROWSER = "Python-Requests"
# Browsers counted as scripted clients by the bot detector.
SCRIPTED_BROWSERS = ("Python-Requests", "PostmanRuntime")

# Entry mode of a hand-keyed card payment.
MANUAL_ENTRY_MODE = "MANUAL_KEY_IN"

# Tiers of the total risk score, highest first: (minimum score, tier).
RISK_TIERS = ((15, "CRITICAL"), (10, "HIGH"), (5, "MEDIUM"))
LOWEST_TIER = "LOW"
HIGH_RISK_TIERS = ("HIGH", "CRITICAL")


@dataclass(frozen=True)
class Thresholds:
    """Cut-offs of the staging flags, detectors and marts."""

    low_credit_score: int = 500
    round_amount_floor: int = 500
    round_amount_unit: int = 100
    daily_spend_limit: int = 10000
    big_payment: int = 2000
    shared_sin_rows: int = 1
    crowded_address_rows: int = 2
    address_claimants: int = 2
    bot_dwell_seconds: int = 5
    ip_recent_claimants: int = 3
    device_mill_claimants: int = 5
    collusion_round_ratio: float = 0.25
    collusion_min_payments: int = 5
    watchlist_exposure: int = 500000
    watchlist_high_risk: int = 15
    investigation_exposure: int = 100000
    investigation_high_risk: int = 5
    bot_attack_scripted: int = 50
    bot_attack_ratio: float = 2.0
    elevated_ratio: float = 1.2
    ring_building_claimants: int = 10
    shared_proxy_claimants: int = 5
    ring_device_claimants: int = 5
    funnelling_lift: float = 3.0
    funnelling_min_payments: int = 5
    structuring_low: int = 5000
    structuring_limit: int = 10000
    structuring_min_payments: int = 2
    fuzzy_max_edits: int = 2
    overlap_lift: float = 3.0
    overlap_claimants: int = 5
    spike_payments: int = 3
    spike_ratio: float = 3.0


DEFAULT = Thresholds()
