"""Bronze landing, identity history and the point-in-time claims fact."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimlens.operators import history as hist
from claimlens.operators import star
from claimlens.plans import history
from claimlens.plans.layers import Layers, published, published_table
from claimlens.sources import bronze
from claimlens.sources.tables import IDENTITY_COLUMNS, LEDGER_COLUMNS, WEB_LOG_COLUMNS
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def lay(spark):
    return Layers(spark, data_root("odd"))


def _bag(df, cols):
    return spark_rows(df, list(cols))


def test_identity_landing_skips_landed_batches_and_resumes(spark, lay):
    table = tempfile.mkdtemp() + "/bronze"
    extracts = bronze.identity_extracts(lay.raw.identities, lay.raw.identity_batches)
    # A first run lands only two batches, as if stopped; the rerun lands the rest once.
    bronze.land_identities(extracts.where(F.col("batch_no") <= 2), table)
    landed = bronze.land_identities(extracts, table)
    again = bronze.land_identities(extracts, table)
    cols = ["batch_no", "batch_at", *IDENTITY_COLUMNS]
    assert _bag(landed, cols) == _bag(extracts, cols) == _bag(again, cols)
    assert landed.count() == lay.raw.identities.count() + lay.raw.identity_batches.count()


def test_log_landing_quarantines_and_skips_landed_files(spark, lay):
    folder = tempfile.mkdtemp()
    logs = lay.raw.web_logs
    files = sorted(r[0] for r in logs.select("file_name").distinct().collect())
    bronze.land_web_logs(logs.where(F.col("file_name").isin(files[: len(files) // 2])), f"{folder}/t", f"{folder}/q")
    landed = bronze.land_web_logs(logs, f"{folder}/t", f"{folder}/q")
    bronze.land_web_logs(logs, f"{folder}/t", f"{folder}/q")
    assert _bag(landed, WEB_LOG_COLUMNS) == _bag(logs, WEB_LOG_COLUMNS)
    quarantine = bronze.read_quarantine(spark, f"{folder}/t", f"{folder}/q")
    assert _bag(quarantine, [*WEB_LOG_COLUMNS, "reason"]) == _bag(bronze.log_quarantine(logs), [*WEB_LOG_COLUMNS, "reason"])
    assert landed.where("is_valid_json").count() + quarantine.count() == logs.count()


def test_ledger_landing_keeps_the_bag(spark, lay):
    path = tempfile.mkdtemp() + "/ledger"
    bronze.land_ledger(lay.raw.ledger, path)
    again = bronze.land_ledger(lay.raw.ledger, path)
    assert _bag(again, LEDGER_COLUMNS) == _bag(lay.raw.ledger, LEDGER_COLUMNS)


@pytest.fixture(scope="module")
def snapshot(spark, lay):
    table = tempfile.mkdtemp() + "/history"
    extracts = bronze.identity_extracts(lay.raw.identities, lay.raw.identity_batches)
    versions, conflicts = hist.identity_snapshot(spark, extracts, table)
    return table, extracts, versions.collect(), conflicts


def test_history_has_one_open_version_per_key_and_no_overlaps(snapshot):
    _, _, versions, _ = snapshot
    by_key = defaultdict(list)
    for v in versions:
        by_key[v.app_id].append(v)
    for rows in by_key.values():
        assert sum(1 for r in rows if r.valid_to is None) == 1
        rows.sort(key=lambda r: r.valid_from)
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to == b.valid_from
        for r in rows:
            assert r.is_current == (r.valid_to is None)


def test_history_is_unchanged_by_a_repeated_run(spark, snapshot):
    table, extracts, versions, _ = snapshot
    again, _ = hist.identity_snapshot(spark, extracts, table)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, versions), key=repr)


def test_history_matches_a_replay_of_the_batches(spark, snapshot):
    _, extracts, versions, _ = snapshot
    rows = hist.tracked_addresses(extracts).collect()
    batches = defaultdict(lambda: defaultdict(set))
    times = {}
    for r in extracts.select("batch_no", "batch_at").collect():
        times[r.batch_no] = min(times.get(r.batch_no, r.batch_at), r.batch_at)
    for r in rows:
        batches[r.batch_no][r.app_id].add((r.street_address, r.city))
    open_v, closed = {}, []
    for b in sorted(batches):
        for key, values in batches[b].items():
            if len(values) != 1:
                continue
            value = next(iter(values))
            cur = open_v.get(key)
            if cur is None:
                open_v[key] = (value, times[b])
            elif cur[0] != value:
                closed.append((key, cur[0][0], cur[0][1], cur[1], times[b]))
                open_v[key] = (value, times[b])
    want = sorted(closed + [(k, v[0][0], v[0][1], v[1], None) for k, v in open_v.items()], key=repr)
    got = sorted(((r.app_id, r.street_address, r.city, r.valid_from, r.valid_to) for r in versions), key=repr)
    assert got == want


def test_current_state_keeps_latest_clean_record(spark, lay):
    extracts = bronze.identity_extracts(lay.raw.identities, lay.raw.identity_batches)
    state, conflicts = hist.identity_current(spark, extracts, tempfile.mkdtemp() + "/current")
    rows = state.collect()
    assert len({r.app_id for r in rows}) == len(rows)
    recs = hist.current_records(extracts).collect()
    counts = defaultdict(int)
    for r in recs:
        counts[(r.batch_no, r.app_id)] += 1
    latest = {}
    for r in sorted(recs, key=lambda r: r.batch_no):
        if counts[(r.batch_no, r.app_id)] == 1:
            latest[r.app_id] = (r.full_name, r.street_address, r.batch_no)
    assert {r.app_id: (r.full_name, r.street_address, r.last_batch_no) for r in rows} == latest


def test_claims_fact_matches_brute_force_lookups(spark, lay):
    history = spark.createDataFrame(
        [tuple(r) for r in hist.identity_snapshot(
            spark, bronze.identity_extracts(lay.raw.identities, lay.raw.identity_batches),
            tempfile.mkdtemp() + "/h")[0].collect()],
        "app_id string, street_address string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "is_current boolean")
    fact = star.claims_fact(lay.ledger_with_merchant, history, lay.logs)
    assert fact.count() == lay.ledger.count()
    logs = defaultdict(list)
    for r in lay.logs.where(F.col("app_id").isNotNull() & F.col("event_timestamp").isNotNull()) \
                     .select("app_id", "event_timestamp", "device_id", "ip_address").collect():
        logs[r.app_id].append(r)
    versions = defaultdict(list)
    for r in history.collect():
        versions[r.app_id].append(r)

    def key(r):
        return (r.event_timestamp, r.device_id is not None, r.device_id or "", r.ip_address is not None,
                r.ip_address or "")

    want = []
    for p in lay.ledger_with_merchant.collect():
        t = p.transaction_at
        last = None
        ver = None
        if t is not None:
            cands = [r for r in logs.get(p.app_id, []) if r.event_timestamp <= t]
            last = max(cands, key=key) if cands else None
            hits = [v for v in versions.get(p.app_id, []) if v.valid_from <= t and (v.valid_to is None or t < v.valid_to)]
            ver = hits[0] if hits else None
        want.append((p.transaction_id, p.app_id, t, ver.valid_from if ver else None, ver.street_address if ver else None,
                     last.device_id if last else None, last.ip_address if last else None,
                     last.event_timestamp if last else None))
    got = [(r.transaction_id, r.app_id, r.transaction_at, r.claimant_valid_from, r.street_address, r.last_device_id,
            r.last_ip_address, r.last_seen_at) for r in fact.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_locations_keep_every_payment_of_the_fact(spark):
    root = data_root("odd")
    fact = history.claims_fact(spark, root)
    dim = history.location_dim(spark, root)
    links = published_table(spark, root, "location_links", "GOLD")
    assert_same(links, duck(root), star.LOCATION_LINKS_SQL)
    placed = star.with_location(fact, links)
    assert placed.count() == fact.count()
    known = dim.select(F.col("city").alias("c"), F.col("postal_code").alias("p"))
    found = placed.where("claimant_valid_from IS NOT NULL").join(
        known, F.col("city").eqNullSafe(F.col("c")) & F.col("postal_code").eqNullSafe(F.col("p")), "left_anti")
    assert found.count() == 0


def test_published_tables_keep_their_name(spark):
    root = "/made/up/root"
    with pytest.raises(LookupError):
        published_table(spark, root, "numbers", "GOLD")
    for n in (3, 5):
        assert published(spark, root, spark.range(n), "numbers", "GOLD").count() == n
    assert published_table(spark, root, "numbers", "GOLD").count() == 5
