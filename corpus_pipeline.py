"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes the documents that its predecessor kept and, but for the last,
returns documents with the same columns.  ``run`` writes every stage to the
shared work folder and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import decontaminate, mixing, ngram_join, sharding, toxicity
from claimlens.llm.storage import documents, join_narrow, stored


#: Columns that a stage adds for its own use; input columns of these names would be taken for them.
ROW, USES = "_pipeline_row", "_pipeline_uses"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, told by ``ROW``.

    That is the doc_id where no row lacks one or shares it.  Otherwise rows are
    numbered, and stored so that they keep their numbers.
    """
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
    if ids.isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _by_row(keyed: DataFrame, *columns: str) -> DataFrame:
    """The texts with their row number in place of the doc_id, for operators that tell rows apart by doc_id."""
    return keyed.select(F.col(ROW).alias("doc_id"), "text", *columns)


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents without those whose row number is rejected (as doc_id)."""
    gone = stored(rejected.select(F.col("doc_id").alias(ROW)), "rejected")
    return join_narrow(keyed, gone, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not score as toxic."""
    keyed = _keyed(docs)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    # A label holds for one row of its document, so that repeated rows do not count more in training.
    first = keyed.groupBy("doc_id").agg(F.min(ROW).alias(ROW))
    labels = stored(labels.join(first, "doc_id").withColumn("doc_id", F.col(ROW)).drop(ROW), "row-labels")
    return _without(keyed, toxicity.document_toxicity(_by_row(keyed), labels).where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that is at least 80 % alike in five-word shingles: the one with the least doc_id.

    Of rows with equal doc_id one stays; a null doc_id comes after all others.
    """
    keyed = _keyed(docs)
    found = stored(ngram_join.similar_documents(_by_row(keyed), percent=80, words=5).select(
        F.col("doc_id").alias(ROW), "component_id"), "near-copies")
    groups = found.join(keyed.select(ROW, "doc_id"), ROW)
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias("stays"),
        F.count(F.lit(1)).alias("n")).where("n > 1")
    return _without(keyed, found.join(first, "component_id").where(F.col(ROW) != F.col("stays")).select(F.col(ROW).alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    keyed = _keyed(docs)
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return _without(keyed, decontaminate.contaminated_documents(_by_row(keyed), items).where("n_hit > 0"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, those of scarce sources repeated as often as the target weights ask for."""
    keyed = _keyed(docs)
    more = mixing.mix_sources(_by_row(keyed, "source")).groupBy(F.col("doc_id").alias(ROW)).agg(
        F.count(F.lit(1)).alias(USES)).where(F.col(USES) > 1)
    uses = F.coalesce(F.col(USES), F.lit(1)).cast("int")
    return join_narrow(keyed, stored(more, "repeats"), ROW, "left") \
        .withColumn(USES, F.explode(F.sequence(F.lit(1), uses))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A shard and a place in it for every document."""
    return sharding.shard_documents(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data root."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
