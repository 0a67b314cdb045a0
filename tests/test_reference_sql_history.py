"""History jobs and the claims fact equal their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from claimlens.operators import history as hist
from claimlens.operators import star
from claimlens.plans import history
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    ("identity_snapshot", history.identity_snapshot, hist.IDENTITY_SNAPSHOT_SQL),
    ("identity_as_of", history.identity_as_of, hist.IDENTITY_AS_OF_SQL),
    ("claimant_dim", history.claimant_dim, hist.CLAIMANT_DIM_SQL),
    ("nurtured_accounts", history.nurtured_accounts, hist.NURTURED_ACCOUNTS_SQL),
    ("identity_current", history.identity_current, hist.IDENTITY_CURRENT_SQL),
    ("claims_fact", history.claims_fact, star.CLAIMS_FACT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)
