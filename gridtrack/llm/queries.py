"""The corpus jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrack.llm import decontaminate, language, licenses, mixing, packing, phrases, quality, simhash, urlfilter, vectors, warc
from gridtrack.llm.common import fold
from gridtrack.sources.store import materialize
from gridtrack.sources.tables import read_table

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3

#: Host, path and verdict of the listed URL rules.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def quality_weights(docs: DataFrame, labels: DataFrame):
    """The quality classifier, learned from the labelled documents outside fold 0 of 5."""
    learned = labels.filter(fold("doc_id", 5) != 0).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return quality.train(learned.join(docs.select("doc_id", "text"), "doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document: a score from 0 to 1 and whether it is kept.

    The classifier learns from four fifths of the labels; documents of the
    remaining fifth are marked ``held_out`` and serve to measure it.
    """
    docs = read_table(spark, folder, "documents")
    score = quality.quality_score(spark, quality_weights(docs, read_table(spark, folder, "labels")))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compression-like fingerprints of every document, and how near its edited text and the next document are."""
    return phrases.compare_neighbours(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in compressed WARC files and list the records read back from them."""
    pages = read_table(spark, folder, "pages")
    to = warc.new_folder(pages)
    read = warc.read_archives(warc.write_archives(pages, to), to)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses each document names, and where the three plain phrases stand in it.

    ``base_labels`` has the labels of the phrases, ``labels`` those of all
    rules; ``score`` is the confidence of the surest statement, 0 without any.
    """
    found = read_table(spark, folder, "documents").select("doc_id", licenses.licenses("text").alias("x")).select("doc_id", "x.*")
    base = F.filter("found", lambda x: x["fixed"])

    def joined(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["first"])).alias("first_word"), F.array_max(F.transform(base, lambda x: x["first"])).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["confidence"])), F.lit(0.0)).alias("score"),
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits.

    One row per document: its fingerprint as 16 hexadecimal digits and the
    smallest ``doc_id`` of its group.
    """
    found = simhash.simhash_groups(read_table(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return urlfilter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more; the smallest id of each is kept."""
    found = vectors.near_vectors(read_table(spark, folder, "embeddings"), least=0.93)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document, repeats counted."""
    plan = mixing.mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the known ones outside fold 2 of 4.

    Documents of that fold are marked ``held_out`` and serve to measure the result.
    """
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language.language(spark, language_model(docs)).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score")


def language_model(docs: DataFrame) -> language.Model:
    return language.train(docs.filter(fold("doc_id", 4) != 2).select("doc_id", "text", "lang"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batch of every document: length buckets that pad least, batches of 65,536 padded words."""
    lengths = materialize(read_table(spark, folder, "documents").select("doc_id", mixing.word_count("text").alias("n_words")))
    return packing.pack(lengths, F.col("n_words")).drop("pack_length")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and in which items.

    A document is contaminated if it has any; ``items_sha256`` is the digest of the item ids.
    """
    found = decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["after"] - x["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
