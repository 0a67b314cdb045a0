"""Load checks and data tests tell their outcome."""

from __future__ import annotations

import logging

import pytest

from claimlens.plans import jobs


def test_repeated_provider_keys_are_counted(spark, small_root, caplog):
    with caplog.at_level(logging.INFO, logger="claimlens.plans.jobs"):
        found = jobs.check_provider_key_unique(spark, small_root)
    assert f"check_provider_key_unique: {found.count()} failures" in caplog.text
