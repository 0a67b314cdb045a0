"""Secrets in texts, and weak candidates that only count when their complements are near.

Strong forms (an assignment to a secret's name, a cloud access key, a long
hexadecimal string) are reported wherever they stand.  A long mixed string
alone is weak.  It is reported when an identifier and an endpoint stand in the
same scope, found by an interval join over character positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import by_row, stored

#: Weak candidates and their complements may be this many characters apart.
SCOPE = 200

#: Kind, pattern, the pattern's group that is measured, and its least length; order settles ties.
STRONG = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
PARTS = (
    ("endpoint", r"""(?:https?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+""", 0, 10),
    ("user", r"""(?i:\b(?:user(?:name)?|login|client_?id|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]+)""", 1, 3),
    ("weak", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}", 0, 20),
)
_ORDER = {kind: i for i, (kind, *_) in enumerate(STRONG + PARTS)}


def _matches(kind: str, pattern: str, group: int):
    """Lengths of the texts between matches, of the matches, and of the measured group, for one text."""
    text, regex = F.col("text"), F.lit(pattern)
    return F.when(text.rlike(pattern), F.struct(
        F.lit(kind).alias("kind"),
        F.arrays_zip(
            F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("length"),
            F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.length).alias("measured")).alias("found")))


def find_spans(docs: DataFrame, forms=STRONG + PARTS) -> DataFrame:
    """(doc_id, kind, start, end) of every match that is long enough; code points, end exclusive."""
    found = (docs.select("doc_id", F.explode(F.array_compact(F.array(*[_matches(k, p, g) for k, p, g, _ in forms])))
                         .alias("m"))
             .select("doc_id", "m.kind", F.posexplode("m.found").alias("at", "f"))
             .select("doc_id", "kind", "at", "f.gap", "f.length", "f.measured").where("length is not null"))
    upto = Window.partitionBy("doc_id", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = F.element_at(F.create_map(*[F.lit(x) for k, _, _, n in forms for x in (k, n)]), F.col("kind"))
    end = F.sum(F.col("gap") + F.col("length")).over(upto)
    return (found.withColumn("end", end).where(F.col("measured") >= least)
            .select("doc_id", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def linked_candidates(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak spans with both an identifier and an endpoint at most ``scope`` characters away.

    Interval join: weak spans are entered in every stretch of the text that they
    touch, complements in every one that they can serve, so a weak span meets
    only those around it.
    """
    weak = spans.where("kind = 'weak'").withColumn("stretch", F.explode(F.sequence(
        F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))
    others = (spans.where("kind in ('access', 'user', 'endpoint')")
              .select("doc_id", F.when(F.col("kind") == "endpoint", "where").otherwise("who").alias("role"),
                      F.col("start").alias("from"), F.col("end").alias("to"))
              .withColumn("stretch", F.explode(F.sequence(
                  F.floor((F.col("from") - scope) / scope) - 1, F.floor((F.col("to") + scope) / scope)))))
    near = (F.col("from") <= F.col("end") + scope) & (F.col("to") + scope >= F.col("start"))
    # A weak string inside a web address or name is part of it, not a secret beside it.
    apart = (F.col("to") <= F.col("start")) | (F.col("from") >= F.col("end"))
    return (weak.join(others, ["doc_id", "stretch"]).where(near & apart)
            .groupBy("doc_id", "start", "end").agg(F.count_if(F.col("role") == "who").alias("who"),
                                                   F.count_if(F.col("role") == "where").alias("where"))
            .where((F.col("who") > 0) & (F.col("where") > 0))
            .select("doc_id", F.lit("weak").alias("kind"), "start", "end"))


def document_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: counts per strong kind, a digest of the strong spans, and all spans.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the strong
    spans), spans.  Spans are written kind:start:end, by start and then kind,
    with commas between.  Null and empty texts have none.  Rows with a null or
    repeated doc_id count as documents of their own.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return by_row(texts, lambda rows: _secrets(rows, scope))


def _secrets(texts: DataFrame, scope: int) -> DataFrame:
    spans = stored(find_spans(texts), "secret-spans")
    strong = spans.where(F.col("kind").isin([k for k, *_ in STRONG]))
    order = F.element_at(F.create_map(*[F.lit(x) for pair in _ORDER.items() for x in pair]), F.col("kind"))
    per_doc = strong.unionByName(linked_candidates(spans, scope)).groupBy("doc_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k, *_ in STRONG],
        F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("all"))

    def joined(items):
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    none = F.coalesce("all", F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>"))
    base = F.filter(none, lambda s: s["order"] < len(STRONG))
    return texts.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k, *_ in STRONG],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(none).alias("spans"))
