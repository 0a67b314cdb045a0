"""Each job equals its reference SQL, run in DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from claimlens.operators import fusion, marts, scoring, staging
from claimlens.plans import jobs
from tests.compare import assert_same, duck

CASES = [
    ("stage_identities", jobs.stage_identities, staging.STAGE_IDENTITIES_SQL, ()),
    ("stage_ledger", jobs.stage_ledger, staging.STAGE_LEDGER_SQL, ()),
    ("stage_logs", jobs.stage_logs, staging.STAGE_LOGS_SQL, ("log_json",)),
    ("profile_link", jobs.profile_link, fusion.PROFILE_LINK_SQL, ()),
    ("profile_link_merged", jobs.profile_link_merged, fusion.PROFILE_LINK_MERGED_SQL, ()),
    ("address_clusters", jobs.address_clusters, fusion.ADDRESS_CLUSTERS_SQL, ()),
    ("device_attribution", jobs.device_attribution, fusion.DEVICE_ATTRIBUTION_SQL, ()),
    ("merchant_integrity", jobs.merchant_integrity, fusion.MERCHANT_INTEGRITY_SQL, ()),
    ("claimant_scores", jobs.claimant_scores, scoring.CLAIMANT_SCORES_SQL, ()),
    ("claimant_risk", jobs.claimant_risk, marts.CLAIMANT_RISK_SQL, ()),
    ("provider_status", jobs.provider_status, marts.PROVIDER_STATUS_SQL, ()),
    ("provider_status_attributed", jobs.provider_status_attributed, marts.PROVIDER_STATUS_ATTRIBUTED_SQL, ()),
    ("daily_velocity", jobs.daily_velocity, marts.DAILY_VELOCITY_SQL, ()),
    ("daily_velocity_attributed", jobs.daily_velocity_attributed, marts.DAILY_VELOCITY_ATTRIBUTED_SQL, ()),
    ("fraud_exposure", jobs.fraud_exposure, marts.FRAUD_EXPOSURE_SQL, ()),
    ("fraud_exposure_attributed", jobs.fraud_exposure_attributed, marts.FRAUD_EXPOSURE_ATTRIBUTED_SQL, ()),
    ("check_provider_key_unique", jobs.check_provider_key_unique, marts.CHECK_PROVIDER_KEY_UNIQUE_SQL, ()),
    ("check_provider_key_not_null", jobs.check_provider_key_not_null, marts.CHECK_PROVIDER_KEY_NOT_NULL_SQL, ()),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,exclude", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql, exclude):
    from tests.conftest import data_root
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql, exclude)
