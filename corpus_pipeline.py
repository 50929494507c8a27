"""From raw documents to training batches: language, quality, near-duplicates, mixing, packing.

Each stage takes (spark, docs, folder) and returns a table, which is written
before the next stage reads it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtrack.llm import language, mixing, packing, quality, queries, simhash
from gridtrack.llm.common import SPACED_WORD
from gridtrack.sources.store import ensure_checkpoint_root
from gridtrack.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones have; drop those without letters, with none likely or in another language."""
    found = language.language(spark, queries.language_model(docs))
    return docs.filter((found["score"] >= 0.5) & (found["fit"] >= 0.5))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier does not reject."""
    weights = queries.quality_weights(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality.quality_score(spark, weights) >= queries.LEAST_QUALITY)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates.

    Rows that repeat an id and its text count as one document. Documents without an id all stay.
    """
    groups = simhash.simhash_groups(docs, shingle_words=4, radius=4)
    others = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("other_id"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc"))
    first = rows.join(others, F.col("doc_id") == F.col("other_id"), "left_anti")
    # The join has already brought rows of one id together, so this needs no shuffle of its own.
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("doc.text")).orderBy("doc_id"))
    return first.withColumn("copy", copy).filter("copy = 1 or doc_id is null").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some repeatedly, so that sources have their weights; each shard is in random order.

    Documents without words are never taken. Those without an id or source take part like any other.
    """
    taken = mixing.mix(docs).filter(F.size("shards") > 0).dropDuplicates(["doc_id", "source"])
    plan = taken.select(F.col("doc_id").alias("id"), F.col("source").alias("of"), F.explode("shards").alias("shard"))
    rows = docs.filter(F.col("text").rlike(SPACED_WORD)).select(F.struct(*docs.columns).alias("doc"))
    mixed = rows.join(plan, F.col("doc.doc_id").eqNullSafe(F.col("id")) & F.col("doc.source").eqNullSafe(F.col("of")))
    # Shards are cut into sections, so that no task gets a whole shard however large it is.
    sections = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // 16)
    section = F.pmod(F.xxhash64(F.lit(9), "id"), F.lit(sections))
    return mixed.repartition("shard", section).sortWithinPartitions("shard", F.xxhash64(F.lit(3), "id", "shard")).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the training batch each belongs to."""
    return packing.pack(docs, mixing.word_count("text"))


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("SimHash near-dedup", one_of_each),
    ("mixing sources", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; results lie in a new shared folder."""
    docs = read_table(spark, folder, "documents")
    root = f"{ensure_checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
