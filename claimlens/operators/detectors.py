"""Fraud-pattern detectors over the staged tables.

Each detector is a grouping job: it aggregates per building, SIN, merchant,
device or claimant, and joins only small per-key results back.  None of them
pairs up the rows of a group, so a ring holding a third of the data costs a
skewed aggregation (split by partial aggregation), not a quadratic blow-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, SCRIPTED_BROWSERS, Thresholds
from claimlens.functions import clean, digits_only, ledger_amount, sin_digits, trim_spaces
from claimlens.operators.staging import staged_ctes
from claimlens.sources.tables import LEDGER_COLUMNS

# Street suffixes folded to their short form in a building key: long form, short form.
STREET_SUFFIXES = (
    ("STREET", "ST"),
    ("AVENUE", "AVE"),
    ("ROAD", "RD"),
    ("DRIVE", "DR"),
    ("PARKWAY", "PKWY"),
    ("CRESCENT", "CRES"),
)

# Unit forms of an address: "N - REST", "UNIT N, REST" and "REST APT N".
_UNIT_DASH = r"^([0-9]+)\s+-\s+(.+)$"
_UNIT_PREFIX = r"^UNIT\s+([0-9]+)\s*,\s*(.+)$"
_UNIT_SUFFIX = r"^(.+?)\s+APT\s+([0-9]+)$"


def canonical_addresses(identities: DataFrame) -> DataFrame:
    """Split unit numbers off addresses and unify street spellings into a building key.

    The key is the building (periods removed, spaces collapsed, the final
    street suffix shortened) and the postal code without spaces.
    """
    addr = F.col("street_address")
    unit = (F.when(addr.rlike(_UNIT_DASH), F.regexp_extract(addr, _UNIT_DASH, 1))
             .when(addr.rlike(_UNIT_PREFIX), F.regexp_extract(addr, _UNIT_PREFIX, 1))
             .when(addr.rlike(_UNIT_SUFFIX), F.regexp_extract(addr, _UNIT_SUFFIX, 2)))
    rest = (F.when(addr.rlike(_UNIT_DASH), F.regexp_extract(addr, _UNIT_DASH, 2))
             .when(addr.rlike(_UNIT_PREFIX), F.regexp_extract(addr, _UNIT_PREFIX, 2))
             .when(addr.rlike(_UNIT_SUFFIX), F.regexp_extract(addr, _UNIT_SUFFIX, 1))
             .otherwise(addr))
    building = F.regexp_replace(F.regexp_replace(rest, r"\.", ""), r"\s+", " ")
    building = F.regexp_replace(building, r"^ | $", "")
    for long, short in STREET_SUFFIXES:
        building = F.regexp_replace(building, rf"\b{long}$", short)
    postal = F.regexp_replace(F.col("postal_code"), r"\s", "")
    key = F.when(addr.isNotNull() & F.col("postal_code").isNotNull(),
                 F.concat(building, F.lit("|"), postal))
    return identities.select("app_id", "street_address", "postal_code", "last_name",
                             unit.alias("unit"), building.alias("building"), key.alias("building_key"))


def building_rings(addresses: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per building key: distinct claimants, units and surnames; a ring has more than 10 claimants."""
    surname = F.upper(trim_spaces(F.col("last_name")))
    return (addresses.where(F.col("building_key").isNotNull())
            .groupBy("building_key")
            .agg(F.count_distinct("app_id").alias("claimants"),
                 F.count_distinct("unit").alias("units"),
                 F.count_distinct(F.when(surname != "", surname)).alias("surnames"))
            .withColumn("is_ring", F.col("claimants") > t.ring_building_claimants))


def ring_claimants(addresses: DataFrame, rings: DataFrame) -> DataFrame:
    """Distinct app_ids with any identity row in a ring building."""
    ring_keys = rings.where("is_ring").select("building_key")
    return (addresses.where(F.col("app_id").isNotNull()).select("app_id", "building_key")
            .join(ring_keys, "building_key", "left_semi").select("app_id").distinct())


def synthetic_identities(identities: DataFrame, ledger: DataFrame) -> DataFrame:
    """Claimants whose SIN digits are shared by several claimants or in the 999 range.

    Holders are counted per digit string from distinct (claimant, digits)
    pairs, so one SIN held by many claimants is one partially aggregated key.
    """
    pairs = (identities.select("app_id", sin_digits(F.col("sin_hash")).alias("sin_digits"))
             .where(F.col("app_id").isNotNull() & F.col("sin_digits").isNotNull()).distinct())
    holders = pairs.groupBy("sin_digits").agg(F.count(F.lit(1)).alias("sin_holders"))
    suspect = holders.where((F.col("sin_holders") > 1) | F.col("sin_digits").startswith("999"))
    chosen = (pairs.join(suspect, "sin_digits", "inner").groupBy("app_id")
              .agg(F.min(F.struct("sin_digits", "sin_holders")).alias("s"))
              .select("app_id", "s.sin_digits", "s.sin_holders"))
    spend = ledger.groupBy("app_id").agg(F.count(F.lit(1)).alias("payments"),
                                         F.sum("amount").alias("total_spend"),
                                         F.count_if(F.col("is_manual_entry_risk")).alias("__manual"))
    out = chosen.join(spend, "app_id", "left")
    payments = F.coalesce(F.col("payments"), F.lit(0))
    return out.select(
        "app_id", "sin_digits", "sin_holders", F.col("sin_digits").startswith("999").alias("is_999_prefix"),
        payments.alias("payments"),
        F.coalesce(F.col("total_spend"), F.lit(0)).cast("decimal(28,2)").alias("total_spend"),
        F.try_divide(F.col("__manual"), F.col("payments")).cast("double").alias("manual_share"),
    )


def provider_funnelling(ledger_with_merchant: DataFrame, cohort: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per merchant: share of payments from cohort claimants and its lift over the overall share.

    The overall share is a scalar subquery, evaluated once and not joined to every row.
    """
    pay = (ledger_with_merchant.select("app_id", clean(F.col("merchant_name")).alias("merchant_name"))
           .where(F.col("merchant_name").isNotNull()))
    marked = pay.join(cohort.select("app_id", F.lit(True).alias("__cohort")), "app_id", "left")
    marked = marked.withColumn("__cohort", F.coalesce(F.col("__cohort"), F.lit(False)))
    per = marked.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("payments"),
                                             F.count_if(F.col("__cohort")).alias("cohort_payments"))
    overall = per.agg((F.sum("cohort_payments") / F.sum("payments")).alias("p")).scalar()
    share = (F.col("cohort_payments") / F.col("payments")).cast("double")
    lift = F.when(overall > 0, share / overall)
    return per.select(
        "merchant_name", "payments", "cohort_payments", share.alias("cohort_share"), lift.alias("lift"),
        F.coalesce((lift > t.funnelling_lift) & (F.col("payments") > t.funnelling_min_payments),
                   F.lit(False)).alias("is_funnelling"),
    )


def funnelling_claimants(ledger_with_merchant: DataFrame, funnelling: DataFrame) -> DataFrame:
    """Distinct app_ids with any payment at a merchant flagged for funnelling."""
    flagged = funnelling.where("is_funnelling").select("merchant_name")
    return (ledger_with_merchant.select("app_id", clean(F.col("merchant_name")).alias("merchant_name"))
            .join(flagged, "merchant_name", "left_semi").select("app_id").distinct())


def is_bot_line() -> Column:
    """Whether a staged log row came through a proxy or from a scripted client."""
    return F.coalesce(F.col("is_proxy"), F.lit(False)) | F.coalesce(F.col("browser").isin(*SCRIPTED_BROWSERS), F.lit(False))


def bot_signals(logs: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per claimant in the logs: shared proxy IPs, ring devices, scripted clients and short dwell.

    IPs and devices are judged on distinct (claimant, IP) and (claimant,
    device) pairs, and only those pairs, not every log row, are joined back.
    """
    rows = logs.where(F.col("app_id").isNotNull())
    per_app = rows.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.bool_or(F.col("browser").isin(*SCRIPTED_BROWSERS)), F.lit(False)).alias("scripted_client"),
        F.coalesce(F.bool_or((F.col("seconds_on_page") >= 0) & (F.col("seconds_on_page") < t.bot_dwell_seconds)),
                   F.lit(False)).alias("fast_dwell"),
    )
    proxy_pairs = rows.where(F.col("is_proxy") & F.col("ip_address").isNotNull()) \
                      .select("app_id", "ip_address").distinct()
    shared_ips = (proxy_pairs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > t.shared_proxy_claimants).select("ip_address"))
    on_shared = proxy_pairs.join(shared_ips, "ip_address", "left_semi").select("app_id").distinct() \
                           .withColumn("shared_proxy_ip", F.lit(True))
    devices = (rows.where(F.col("device_id").isNotNull()).groupBy("device_id")
               .agg(F.count_distinct("app_id").alias("n"),
                    F.count_if(F.coalesce(F.col("is_proxy"), F.lit(False))).alias("proxied"),
                    F.count(F.lit(1)).alias("rows")))
    ring_devices = devices.where((F.col("n") > t.ring_device_claimants)
                                 & (F.col("proxied") * 2 > F.col("rows"))).select("device_id")
    device_pairs = rows.where(F.col("device_id").isNotNull()).select("app_id", "device_id").distinct()
    on_ring = device_pairs.join(ring_devices, "device_id", "left_semi").select("app_id").distinct() \
                          .withColumn("ring_device", F.lit(True))
    out = per_app.join(on_shared, "app_id", "left").join(on_ring, "app_id", "left")
    shared = F.coalesce(F.col("shared_proxy_ip"), F.lit(False))
    ring = F.coalesce(F.col("ring_device"), F.lit(False))
    return out.select("app_id", "sessions", shared.alias("shared_proxy_ip"), ring.alias("ring_device"),
                      "scripted_client", "fast_dwell",
                      (ring | shared | F.col("scripted_client")).alias("is_bot"))


def structuring(ledger: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per claimant: payments kept just under the reporting limit, their sum and share, and round payments."""
    band = (F.col("amount") >= t.structuring_low) & (F.col("amount") < t.structuring_limit)
    g = ledger.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(band).alias("band_payments"),
        F.sum(F.when(band, F.col("amount"))).alias("__band_amount"),
        F.count_if(F.col("is_suspicious_round_amount")).alias("round_payments"),
    )
    return g.select(
        "app_id", "payments", "band_payments",
        F.coalesce(F.col("__band_amount"), F.lit(0)).cast("decimal(28,2)").alias("band_amount"),
        (F.col("band_payments") / F.col("payments")).cast("double").alias("band_share"),
        "round_payments",
        (F.col("band_payments") >= t.structuring_min_payments).alias("is_structuring"),
    )


def double_billing(raw_ledger: DataFrame) -> DataFrame:
    """Raw payment rows delivered more than once, with the copy count and the excess dollars."""
    g = raw_ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    excess = (ledger_amount(F.col("amount")) * (F.col("copies") - 1)).cast("decimal(28,2)")
    return g.select(*LEDGER_COLUMNS, "copies", excess.alias("excess_amount"))


def dedup_ledger(raw_ledger: DataFrame) -> DataFrame:
    """The raw ledger with whole-row repeats removed (null equal to null, text exact)."""
    return raw_ledger.select(*LEDGER_COLUMNS).dropDuplicates()


# ---------------------------------------------------------------------------
# Watchlist matching.  The watchlist is a small lookup table; its size is
# checked before it is broadcast, and a list over the limit is joined normally.

WATCHLIST_BROADCAST_ROWS = 100_000


def _bounded(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= rows else df


def active_watchlist(watchlist: DataFrame) -> DataFrame:
    """Active entries with a pattern, normalised for comparison (postal codes without spaces)."""
    p = clean(F.col("pattern"))
    norm = F.when(F.col("list_type") == "POSTAL_CODE", F.regexp_replace(p, r"\s", "")).otherwise(p)
    entries = (watchlist.where(F.col("active") & F.col("pattern").isNotNull())
               .select("entry_id", clean(F.col("list_type")).alias("list_type"), norm.alias("pattern")))
    return _bounded(entries, WATCHLIST_BROADCAST_ROWS)


def _entries_by(entries: DataFrame, list_type: str, key: str) -> DataFrame:
    return (entries.where(F.col("list_type") == list_type)
            .groupBy(F.col("pattern").alias(key)).agg(F.collect_set("entry_id").alias(f"__{key}_entries")))


def claimant_watch_matches(identities: DataFrame, entries: DataFrame) -> DataFrame:
    """Per app_id: watchlist entries matched by the postal code or SIN prefix of any identity row.

    A SIN-prefix match is an equi-join on the leading digits, one probe per
    prefix length present in the list, instead of a prefix test against every entry.
    """
    ids = identities.select(
        clean(F.col("app_id")).alias("app_id"),
        F.regexp_replace(F.col("postal_code"), r"\s", "").alias("postal"),
        digits_only(F.col("sin_hash")).alias("digits"),
    ).where(F.col("app_id").isNotNull())
    postal = ids.join(entries.where(F.col("list_type") == "POSTAL_CODE"),
                      F.col("postal") == F.col("pattern"), "inner").select("app_id", "entry_id")
    prefixes = entries.where(F.col("list_type") == "SIN_PREFIX")
    # The distinct prefix lengths of a bounded list: a handful of numbers.
    lengths = sorted(r[0] for r in prefixes.select(F.length("pattern")).distinct().collect() if r[0])
    matches = postal
    if lengths:
        plen = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("plen")
        probes = (ids.select("app_id", "digits", plen).where(F.length("digits") >= F.col("plen"))
                  .select("app_id", F.expr("substring(digits, 1, plen)").alias("prefix")))
        sin = probes.join(prefixes, F.col("prefix") == F.col("pattern"), "inner").select("app_id", "entry_id")
        matches = matches.unionByName(sin)
    return matches.groupBy("app_id").agg(F.collect_set("entry_id").alias("__app_entries"))


def _sorted_entries(*cols: Column) -> Column:
    parts = [F.coalesce(c, F.array().cast("array<bigint>")) for c in cols]
    return F.array_sort(F.array_distinct(F.concat(*parts)))


def watchlist_payments(identities: DataFrame, ledger_with_merchant: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Payments whose claimant (postal code, SIN prefix) or merchant matches an active entry."""
    entries = active_watchlist(watchlist)
    by_app = claimant_watch_matches(identities, entries)
    by_merchant = _entries_by(entries, "MERCHANT", "merchant")
    pay = ledger_with_merchant.withColumn("__merchant", clean(F.col("merchant_name")))
    hits = (pay.join(by_app, "app_id", "left")
            .join(by_merchant, F.col("__merchant") == F.col("merchant"), "left")
            .where(F.col("__app_entries").isNotNull() | F.col("__merchant_entries").isNotNull()))
    return hits.select("transaction_id", "app_id", "transaction_at", "amount",
                       _sorted_entries(F.col("__app_entries"), F.col("__merchant_entries")).alias("matched_entries"))


def watchlist_sessions(identities: DataFrame, logs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Log rows whose IP, device or claimant (postal code, SIN prefix) matches an active entry."""
    entries = active_watchlist(watchlist)
    by_app = claimant_watch_matches(identities, entries).withColumnRenamed("app_id", "__app")
    by_ip = _entries_by(entries, "IP", "ip")
    by_device = _entries_by(entries, "DEVICE", "device")
    rows = logs.select("session_id", "app_id", "ip_address", "device_id", "event_timestamp",
                       clean(F.col("app_id")).alias("__app_clean"),
                       clean(F.col("ip_address")).alias("__ip"), clean(F.col("device_id")).alias("__device"))
    hits = (rows.join(by_app, F.col("__app_clean") == F.col("__app"), "left")
            .join(by_ip, F.col("__ip") == F.col("ip"), "left")
            .join(by_device, F.col("__device") == F.col("device"), "left")
            .where(F.col("__app_entries").isNotNull() | F.col("__ip_entries").isNotNull()
                   | F.col("__device_entries").isNotNull()))
    return hits.select("session_id", "app_id", "ip_address", "device_id", "event_timestamp",
                       _sorted_entries(F.col("__app_entries"), F.col("__ip_entries"),
                                       F.col("__device_entries")).alias("matched_entries"))


# Reference SQL (DuckDB dialect) over the raw tables, stating what each detector returns.

_BUILDING_SQL = r"""
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(regexp_replace(rest, '\.', '', 'g'), '\s+', ' ', 'g'), '^ | $', '', 'g'),
    '\bSTREET$', 'ST'), '\bAVENUE$', 'AVE'), '\bROAD$', 'RD'), '\bDRIVE$', 'DR'), '\bPARKWAY$', 'PKWY'),
    '\bCRESCENT$', 'CRES')"""

ADDRESSES_CTE = rf""",
addr_parts AS (
  SELECT app_id, street_address, postal_code, last_name,
         CASE WHEN regexp_full_match(street_address, '([0-9]+)\s+-\s+(.+)')
                THEN regexp_extract(street_address, '^([0-9]+)\s+-\s+(.+)$', 1)
              WHEN regexp_full_match(street_address, 'UNIT\s+([0-9]+)\s*,\s*(.+)')
                THEN regexp_extract(street_address, '^UNIT\s+([0-9]+)\s*,\s*(.+)$', 1)
              WHEN regexp_full_match(street_address, '(.+?)\s+APT\s+([0-9]+)')
                THEN regexp_extract(street_address, '^(.+?)\s+APT\s+([0-9]+)$', 2) END AS unit,
         CASE WHEN regexp_full_match(street_address, '([0-9]+)\s+-\s+(.+)')
                THEN regexp_extract(street_address, '^([0-9]+)\s+-\s+(.+)$', 2)
              WHEN regexp_full_match(street_address, 'UNIT\s+([0-9]+)\s*,\s*(.+)')
                THEN regexp_extract(street_address, '^UNIT\s+([0-9]+)\s*,\s*(.+)$', 2)
              WHEN regexp_full_match(street_address, '(.+?)\s+APT\s+([0-9]+)')
                THEN regexp_extract(street_address, '^(.+?)\s+APT\s+([0-9]+)$', 1)
              ELSE street_address END AS rest
  FROM stage_identities),
canonical_addresses AS (
  SELECT app_id, street_address, postal_code, last_name, unit, {_BUILDING_SQL} AS building,
         CASE WHEN street_address IS NOT NULL AND postal_code IS NOT NULL
              THEN {_BUILDING_SQL} || '|' || regexp_replace(postal_code, '\s', '', 'g') END AS building_key
  FROM addr_parts),
building_rings AS (
  SELECT building_key, count(DISTINCT app_id) AS claimants, count(DISTINCT unit) AS units,
         count(DISTINCT CASE WHEN upper(trim(last_name, ' ')) <> '' THEN upper(trim(last_name, ' ')) END) AS surnames,
         count(DISTINCT app_id) > 10 AS is_ring
  FROM canonical_addresses WHERE building_key IS NOT NULL GROUP BY 1),
ring_claimants AS (
  SELECT DISTINCT a.app_id FROM canonical_addresses a JOIN building_rings r ON a.building_key = r.building_key
  WHERE r.is_ring AND a.app_id IS NOT NULL)"""

CANONICAL_ADDRESSES_SQL = staged_ctes() + ADDRESSES_CTE + "\nSELECT * FROM canonical_addresses"
BUILDING_RINGS_SQL = staged_ctes() + ADDRESSES_CTE + "\nSELECT * FROM building_rings"

SYNTHETIC_CTE = r""",
sin_pairs AS (
  SELECT DISTINCT app_id, regexp_replace(sin_hash, '[^0-9]', '', 'g') AS sin_digits FROM stage_identities
  WHERE app_id IS NOT NULL AND length(regexp_replace(sin_hash, '[^0-9]', '', 'g')) = 9),
sin_holders AS (SELECT sin_digits, count(*) AS sin_holders FROM sin_pairs GROUP BY 1),
chosen AS (
  SELECT p.app_id, min(p.sin_digits) AS sin_digits FROM sin_pairs p JOIN sin_holders h USING (sin_digits)
  WHERE h.sin_holders > 1 OR p.sin_digits LIKE '999%' GROUP BY 1),
spend AS (SELECT app_id, count(*) AS payments, sum(amount) AS total_spend,
                 count(*) FILTER (WHERE is_manual_entry_risk) AS manual FROM stage_ledger GROUP BY 1),
synthetic_identities AS (
  SELECT c.app_id, c.sin_digits, h.sin_holders, c.sin_digits LIKE '999%' AS is_999_prefix,
         coalesce(s.payments, 0) AS payments, CAST(coalesce(s.total_spend, 0) AS DECIMAL(28,2)) AS total_spend,
         CASE WHEN coalesce(s.payments, 0) > 0 THEN s.manual / s.payments END AS manual_share
  FROM chosen c JOIN sin_holders h ON c.sin_digits = h.sin_digits LEFT JOIN spend s ON c.app_id = s.app_id)"""

SYNTHETIC_IDENTITIES_SQL = staged_ctes() + SYNTHETIC_CTE + "\nSELECT * FROM synthetic_identities"

BOT_SIGNALS_CTE = r""",
bot_rows AS (SELECT * FROM stage_logs WHERE app_id IS NOT NULL),
shared_ips AS (
  SELECT ip_address FROM bot_rows WHERE is_proxy AND ip_address IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT app_id) > 5),
ring_devices AS (
  SELECT device_id FROM bot_rows WHERE device_id IS NOT NULL GROUP BY 1
  HAVING count(DISTINCT app_id) > 5 AND 2 * count(*) FILTER (WHERE coalesce(is_proxy, false)) > count(*)),
bot_signals AS (
  SELECT app_id, count(*) AS sessions,
         coalesce(bool_or(is_proxy AND ip_address IN (SELECT ip_address FROM shared_ips)), false) AS shared_proxy_ip,
         coalesce(bool_or(device_id IN (SELECT device_id FROM ring_devices)), false) AS ring_device,
         coalesce(bool_or(browser IN ('Python-Requests', 'PostmanRuntime')), false) AS scripted_client,
         coalesce(bool_or(seconds_on_page >= 0 AND seconds_on_page < 5), false) AS fast_dwell
  FROM bot_rows GROUP BY 1)"""

BOT_SIGNALS_SQL = staged_ctes() + BOT_SIGNALS_CTE + """
SELECT *, ring_device OR shared_proxy_ip OR scripted_client AS is_bot FROM bot_signals"""

STRUCTURING_CTE = """,
structuring AS (
  SELECT app_id, count(*) AS payments,
         count(*) FILTER (WHERE amount >= 5000 AND amount < 10000) AS band_payments,
         CAST(coalesce(sum(amount) FILTER (WHERE amount >= 5000 AND amount < 10000), 0) AS DECIMAL(28,2)) AS band_amount,
         count(*) FILTER (WHERE amount >= 5000 AND amount < 10000) / count(*) AS band_share,
         count(*) FILTER (WHERE is_suspicious_round_amount) AS round_payments,
         count(*) FILTER (WHERE amount >= 5000 AND amount < 10000) >= 2 AS is_structuring
  FROM stage_ledger WHERE app_id IS NOT NULL GROUP BY 1)"""

STRUCTURING_SQL = staged_ctes() + STRUCTURING_CTE + "\nSELECT * FROM structuring"

_RAW_LEDGER_COLUMNS = "txn_id, app_id, txn_time, amount, merchant_name, merchant_cat, mcc_code, entry_mode, status"

DOUBLE_BILLING_SQL = rf"""
SELECT {_RAW_LEDGER_COLUMNS}, count(*) AS copies,
       CAST((count(*) - 1) * CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]{{1,2}})?')
                                  THEN try_cast(amount AS DECIMAL(18,2)) END AS DECIMAL(28,2)) AS excess_amount
FROM ledger GROUP BY {_RAW_LEDGER_COLUMNS} HAVING count(*) > 1
"""

DEDUP_LEDGER_SQL = f"SELECT DISTINCT {_RAW_LEDGER_COLUMNS} FROM ledger"

FUNNELLING_CTE = """,
funnel_rows AS (
  SELECT upper(trim(l.merchant_name, ' ')) AS merchant_name, r.app_id IS NOT NULL AS cohort
  FROM stage_ledger_m l
  LEFT JOIN ring_claimants r ON l.app_id = r.app_id
  WHERE l.merchant_name IS NOT NULL),
funnel_overall AS (SELECT count(*) FILTER (WHERE cohort) / count(*) AS p FROM funnel_rows),
provider_funnelling AS (
  SELECT merchant_name, count(*) AS payments, count(*) FILTER (WHERE cohort) AS cohort_payments,
         count(*) FILTER (WHERE cohort) / count(*) AS cohort_share,
         CASE WHEN (SELECT p FROM funnel_overall) > 0
              THEN (count(*) FILTER (WHERE cohort) / count(*)) / (SELECT p FROM funnel_overall) END AS lift
  FROM funnel_rows GROUP BY 1)"""

PROVIDER_FUNNELLING_SQL = staged_ctes() + ADDRESSES_CTE + FUNNELLING_CTE + """
SELECT *, coalesce(lift > 3 AND payments > 5, false) AS is_funnelling FROM provider_funnelling"""


def _watch_entries_cte() -> str:
    return r""",
entries AS (
  SELECT entry_id, upper(trim(list_type, ' ')) AS list_type,
         CASE WHEN list_type = 'POSTAL_CODE' THEN regexp_replace(upper(trim(pattern, ' ')), '\s', '', 'g')
              ELSE upper(trim(pattern, ' ')) END AS pattern
  FROM watchlist WHERE active AND pattern IS NOT NULL),
app_matches AS (
  SELECT i.app_id, e.entry_id FROM stage_identities i JOIN entries e
    ON (e.list_type = 'POSTAL_CODE' AND regexp_replace(i.postal_code, '\s', '', 'g') = e.pattern)
    OR (e.list_type = 'SIN_PREFIX' AND starts_with(regexp_replace(i.sin_hash, '[^0-9]', '', 'g'), e.pattern))
  WHERE i.app_id IS NOT NULL)"""


WATCHLIST_PAYMENTS_SQL = staged_ctes() + _watch_entries_cte() + """,
pay AS (SELECT *, upper(trim(merchant_name, ' ')) AS merchant, row_number() OVER () AS rid FROM stage_ledger_m),
hits AS (
  SELECT p.rid, a.entry_id FROM pay p JOIN app_matches a ON p.app_id = a.app_id
  UNION ALL
  SELECT p.rid, e.entry_id FROM pay p JOIN entries e ON e.list_type = 'MERCHANT' AND p.merchant = e.pattern)
SELECT p.transaction_id, p.app_id, p.transaction_at, p.amount,
       list_sort(list_distinct(list(h.entry_id))) AS matched_entries
FROM pay p JOIN hits h ON p.rid = h.rid
GROUP BY p.rid, p.transaction_id, p.app_id, p.transaction_at, p.amount
"""

WATCHLIST_SESSIONS_SQL = staged_ctes() + _watch_entries_cte() + """,
sess AS (SELECT *, row_number() OVER () AS rid FROM stage_logs),
hits AS (
  SELECT s.rid, a.entry_id FROM sess s JOIN app_matches a ON upper(trim(s.app_id, ' ')) = a.app_id
  UNION ALL
  SELECT s.rid, e.entry_id FROM sess s JOIN entries e
    ON (e.list_type = 'IP' AND upper(trim(s.ip_address, ' ')) = e.pattern)
    OR (e.list_type = 'DEVICE' AND upper(trim(s.device_id, ' ')) = e.pattern))
SELECT s.session_id, s.app_id, s.ip_address, s.device_id, s.event_timestamp,
       list_sort(list_distinct(list(h.entry_id))) AS matched_entries
FROM sess s JOIN hits h ON s.rid = h.rid
GROUP BY s.rid, s.session_id, s.app_id, s.ip_address, s.device_id, s.event_timestamp
"""
