"""Star schema: a claims fact with point-in-time lookups, and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import clean, hour_start
from claimlens.operators.staging import identity_columns, staged_ctes

FACT_COLUMNS = (
    "transaction_id", "app_id", "transaction_at", "date_key", "amount", "clinic_name", "claimant_valid_from",
    "street_address", "city", "last_device_id", "last_ip_address", "last_seen_at",
)


def date_key(ts) -> F.Column:
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def last_seen_before(payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Payments with the latest log row of the same claimant at or before the payment time.

    An as-of join without a whole-claimant window: time is cut into hours.
    Per (claimant, hour) the latest log is aggregated; a window over one
    claimant's hours (bounded by the calendar, not by its row count) carries the
    latest earlier log into each hour that has payments, as a carry row; a
    window over one (claimant, hour) then takes the running maximum of
    (time, device, IP) up to each payment.  Payments keep their row count.
    """
    hour = hour_start(F.col("__t"))
    rec = F.struct(F.col("__t").alias("ts"), F.col("device_id").alias("device_id"),
                   F.col("ip_address").alias("ip_address"))
    rec_type = "struct<ts:timestamp_ntz,device_id:string,ip_address:string>"
    seen = (logs.where(F.col("app_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .select("app_id", F.col("event_timestamp").alias("__t"), "device_id", "ip_address")
            .select("app_id", "__t", hour.alias("__hour"), rec.alias("__rec")))
    pay = payments.select("*", F.col("transaction_at").alias("__t")).withColumn("__hour", hour)
    hourly = seen.groupBy("app_id", "__hour").agg(F.max("__rec").alias("__rec"))
    pay_hours = pay.where(F.col("__hour").isNotNull()).select("app_id", "__hour").distinct() \
                   .withColumn("__rec", F.lit(None).cast(rec_type)).withColumn("__pay", F.lit(True))
    hour_no = F.datediff(F.to_date("__hour"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("__hour")
    by_hour = Window.partitionBy("app_id").orderBy(hour_no) \
                    .rangeBetween(Window.unboundedPreceding, -1)
    carried = (hourly.withColumn("__pay", F.lit(False)).unionByName(pay_hours)
               .withColumn("__prior", F.max("__rec").over(by_hour))
               .where(F.col("__pay") & F.col("__prior").isNotNull())
               .select("app_id", "__hour", F.col("__prior").alias("__rec")))
    cols = payments.columns
    blank = {c: F.lit(None).cast(payments.schema[c].dataType) for c in cols if c != "app_id"}
    carry_rows = carried.select("app_id", "__hour", F.col("__hour").alias("__t"), F.lit(-1).alias("__kind"),
                                "__rec", *[v.alias(k) for k, v in blank.items()])
    log_rows = seen.select("app_id", "__hour", "__t", F.lit(0).alias("__kind"), "__rec",
                           *[v.alias(k) for k, v in blank.items()])
    pay_rows = pay.select("app_id", "__hour", "__t", F.lit(1).alias("__kind"),
                          F.lit(None).cast(rec_type).alias("__rec"), *[c for c in cols if c != "app_id"])
    in_hour = Window.partitionBy("app_id", "__hour").orderBy("__t", "__kind") \
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stacked = carry_rows.unionByName(log_rows).unionByName(pay_rows)
    found = stacked.withColumn("__last", F.max("__rec").over(in_hour)).where(F.col("__kind") == 1)
    last = F.when(F.col("transaction_at").isNotNull(), F.col("__last"))
    return found.select(*cols, last.getField("device_id").alias("last_device_id"),
                        last.getField("ip_address").alias("last_ip_address"),
                        last.getField("ts").alias("last_seen_at"))


def claims_fact(ledger_with_merchant: DataFrame, history: DataFrame, logs: DataFrame) -> DataFrame:
    """Each payment with the claimant version valid then, its clinic, date key and last device seen before it.

    The version lookup joins on the claimant and keeps the one version whose
    half-open interval holds the payment time; versions do not overlap, so a
    payment never gains or loses rows.
    """
    pay = ledger_with_merchant.select("transaction_id", "app_id", "transaction_at", "amount",
                                      clean(F.col("merchant_name")).alias("clinic_name"))
    with_device = last_seen_before(pay, logs)
    v = history.select(F.col("app_id").alias("__v_app"), F.col("valid_from").alias("claimant_valid_from"),
                       F.col("valid_to").alias("__v_to"), F.col("street_address").alias("__street"),
                       F.col("city").alias("__city"))
    cond = ((F.col("app_id") == F.col("__v_app")) & (F.col("claimant_valid_from") <= F.col("transaction_at"))
            & (F.col("__v_to").isNull() | (F.col("transaction_at") < F.col("__v_to"))))
    joined = with_device.join(v, cond, "left")
    return joined.select("transaction_id", "app_id", "transaction_at", date_key(F.col("transaction_at")).alias("date_key"),
                         "amount", "clinic_name", "claimant_valid_from", F.col("__street").alias("street_address"),
                         F.col("__city").alias("city"), "last_device_id", "last_ip_address", "last_seen_at")


def write_claims_fact(fact: DataFrame, path: str) -> None:
    """Write the fact to a new folder, partitioned by month (yyyymm of date_key)."""
    (fact.withColumn("date_month", (F.col("date_key") / 100).cast("int"))
     .write.partitionBy("date_month").parquet(path))


def clinic_dim(ledger_with_merchant: DataFrame) -> DataFrame:
    """Per clinic: its most frequent category and code (ties to the least), payments and payment span."""
    rows = ledger_with_merchant.select(clean(F.col("merchant_name")).alias("clinic_name"), "merchant_category",
                                       "mcc_code", "transaction_at").where(F.col("clinic_name").isNotNull())

    def mode(col: str) -> DataFrame:
        counts = rows.where(F.col(col).isNotNull()).groupBy("clinic_name", col).agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("clinic_name").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col(col).alias("v"))).alias("m"))
        return best.select("clinic_name", F.col("m.v").alias(col))

    base = rows.groupBy("clinic_name").agg(F.count(F.lit(1)).alias("payments"),
                                          F.min("transaction_at").alias("first_payment_at"),
                                          F.max("transaction_at").alias("last_payment_at"))
    out = base.join(mode("merchant_category"), "clinic_name", "left").join(mode("mcc_code"), "clinic_name", "left")
    return out.select("clinic_name", "merchant_category", "mcc_code", "payments", "first_payment_at", "last_payment_at")


def _delivered_locations(extracts: DataFrame) -> DataFrame:
    rows = identity_columns(extracts).select("app_id", "street_address", "city", "postal_code")
    return rows.withColumn("postal_code", F.replace("postal_code", F.lit(" "), F.lit("")))


def location_dim(extracts: DataFrame) -> DataFrame:
    """One row per city and postal code of any identity record, with its addresses and claimants.

    Case, padding and spaces inside a postal code never split a location; a
    missing city or postal code is a value of its own.
    """
    return _delivered_locations(extracts).groupBy("city", "postal_code").agg(
        F.count_distinct("street_address").alias("addresses"), F.count_distinct("app_id").alias("claimants")) \
        .select("city", "postal_code", F.substring("postal_code", 1, 3).alias("postal_area"), "addresses", "claimants")


def location_links(extracts: DataFrame) -> DataFrame:
    """(street_address, city, postal_code): the one location of every delivered address.

    Its postal code is the one most often delivered with it, on ties the least,
    and null if it never came with one.
    """
    codes = _delivered_locations(extracts).groupBy("street_address", "city", "postal_code").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("postal_code").isNotNull(), F.struct((-F.col("n")).alias("n"), "postal_code")))
    return codes.groupBy("street_address", "city").agg(best.alias("best")) \
                .select("street_address", "city", F.col("best.postal_code").alias("postal_code"))


def with_location(fact: DataFrame, links: DataFrame) -> DataFrame:
    """The claims fact with the postal code of each payment's address; no payment is lost or repeated."""
    side = links.select(F.col("street_address").alias("__street"), F.col("city").alias("__city"), "postal_code")
    cond = F.col("street_address").eqNullSafe(F.col("__street")) & F.col("city").eqNullSafe(F.col("__city"))
    return fact.join(side, cond, "left").drop("__street", "__city")


def device_dim(logs: DataFrame) -> DataFrame:
    """Per logged device: distinct claimants, IPs and browsers, proxy share and activity span."""
    return (logs.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count_distinct("app_id").alias("claimants"), F.count_distinct("ip_address").alias("ip_addresses"),
        F.count_distinct("browser").alias("browsers"),
        (F.count_if(F.coalesce(F.col("is_proxy"), F.lit(False))) / F.count(F.lit(1))).cast("double").alias("proxy_share"),
        F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen")))


def date_dim(ledger: DataFrame, logs: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last day of payment or web activity, gaps filled.

    Only the two end dates are aggregated; the day rows come from a sequence
    between them, so the table grows with the time span, not the data.
    """
    days = ledger.select(F.to_date("transaction_at").alias("d")).unionByName(
        logs.select(F.to_date("event_timestamp").alias("d")))
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    cal = span.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    dow = ((F.dayofweek("calendar_date") + 5) % 7 + 1).cast("int")
    return cal.select(date_key(F.col("calendar_date")).alias("date_key"), "calendar_date",
                      F.year("calendar_date").alias("year"), F.month("calendar_date").alias("month"),
                      dow.alias("day_of_week"), (dow >= 6).alias("is_weekend"))


# Reference SQL (DuckDB dialect) over the raw tables for the dimensions.

CLINIC_DIM_SQL = staged_ctes() + """,
rows AS (SELECT upper(trim(merchant_name, ' ')) AS clinic_name, merchant_category, mcc_code, transaction_at
         FROM stage_ledger_m WHERE merchant_name IS NOT NULL),
cat AS (SELECT clinic_name, arg_min(merchant_category, k) AS merchant_category FROM (
          SELECT clinic_name, merchant_category, struct_pack(n := -count(*), v := merchant_category) AS k
          FROM rows WHERE merchant_category IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
mcc AS (SELECT clinic_name, arg_min(mcc_code, k) AS mcc_code FROM (
          SELECT clinic_name, mcc_code, struct_pack(n := -count(*), v := mcc_code) AS k
          FROM rows WHERE mcc_code IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
base AS (SELECT clinic_name, count(*) AS payments, min(transaction_at) AS first_payment_at,
                max(transaction_at) AS last_payment_at FROM rows GROUP BY 1)
SELECT base.clinic_name, cat.merchant_category, mcc.mcc_code, payments, first_payment_at, last_payment_at
FROM base LEFT JOIN cat ON base.clinic_name = cat.clinic_name LEFT JOIN mcc ON base.clinic_name = mcc.clinic_name
"""

_LOCATION_ROWS_SQL = """
WITH rows AS (SELECT upper(trim(app_id, ' ')) AS app_id, upper(trim(address, ' ')) AS street_address,
                     upper(trim(city, ' ')) AS city, replace(upper(trim(postal_code, ' ')), ' ', '') AS postal_code
              FROM (SELECT app_id, address, city, postal_code FROM identities
                    UNION ALL SELECT app_id, address, city, postal_code FROM identity_batches))"""

LOCATION_DIM_SQL = _LOCATION_ROWS_SQL + """
SELECT city, postal_code, substr(postal_code, 1, 3) AS postal_area, count(DISTINCT street_address) AS addresses,
       count(DISTINCT app_id) AS claimants
FROM rows GROUP BY 1, 2
"""

LOCATION_LINKS_SQL = _LOCATION_ROWS_SQL + """
SELECT street_address, city, arg_min(postal_code, (-n, postal_code)) FILTER (WHERE postal_code IS NOT NULL) AS postal_code
FROM (SELECT street_address, city, postal_code, count(*) AS n FROM rows GROUP BY ALL) GROUP BY 1, 2
"""

DEVICE_DIM_SQL = staged_ctes() + """
SELECT device_id, count(DISTINCT app_id) AS claimants, count(DISTINCT ip_address) AS ip_addresses,
       count(DISTINCT browser) AS browsers,
       count(*) FILTER (WHERE coalesce(is_proxy, false)) / count(*) AS proxy_share,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM stage_logs WHERE device_id IS NOT NULL GROUP BY 1
"""

DATE_DIM_SQL = staged_ctes() + """,
days AS (SELECT CAST(transaction_at AS DATE) AS d FROM stage_ledger
         UNION ALL SELECT CAST(event_timestamp AS DATE) FROM stage_logs),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM days),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date
        FROM span WHERE lo IS NOT NULL)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key, calendar_date,
       CAST(year(calendar_date) AS INTEGER) AS year, CAST(month(calendar_date) AS INTEGER) AS month,
       CAST(isodow(calendar_date) AS INTEGER) AS day_of_week, isodow(calendar_date) >= 6 AS is_weekend
FROM cal
"""


def _claims_fact_sql() -> str:
    from claimlens.operators.history import SNAPSHOT_CTE
    return SNAPSHOT_CTE + ", " + staged_ctes()[len("WITH "):] + """,
seen AS (SELECT app_id, event_timestamp AS ts, max(struct_pack(d := device_id, i := ip_address)) AS rec
         FROM stage_logs WHERE app_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2),
pay AS (SELECT *, row_number() OVER () AS rid FROM stage_ledger_m),
last_seen AS (SELECT p.rid, s.ts, s.rec FROM pay p ASOF JOIN seen s
              ON p.app_id = s.app_id AND p.transaction_at >= s.ts)
SELECT p.transaction_id, p.app_id, p.transaction_at,
       CAST(strftime(p.transaction_at, '%Y%m%d') AS INTEGER) AS date_key, p.amount,
       upper(trim(p.merchant_name, ' ')) AS clinic_name, v.valid_from AS claimant_valid_from,
       v.street_address, v.city, l.rec.d AS last_device_id, l.rec.i AS last_ip_address, l.ts AS last_seen_at
FROM pay p
LEFT JOIN last_seen l ON p.rid = l.rid
LEFT JOIN identity_snapshot v ON p.app_id = v.app_id AND v.valid_from <= p.transaction_at
     AND (v.valid_to IS NULL OR p.transaction_at < v.valid_to)"""


CLAIMS_FACT_SQL = _claims_fact_sql()
