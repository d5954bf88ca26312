"""From raw documents to a training mix: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm import decontamination, jaccard, jobs, mixing, quality, repeats
from accountlens.llm.texts import free_names
from accountlens.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects: junk, toxic or empty ones."""
    judged = quality.judge(docs, jobs.table(spark, sf_dir, "labels"))
    return judged.where("keep").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word shingles."""
    # An id may be missing or stand for several texts, so a document is known by both; those without an id come last.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    (known,) = free_names(docs.columns, "known")
    groups = jaccard.similar_groups(docs.select(key.alias(known), "text"), size=5, percent=80, id_col=known)
    others = groups.where(F.col("component_id") < F.col(known)).select(known).distinct()
    once = docs.withColumn(known, key).dropDuplicates([known])
    return once.join(others, known, "left_anti").select(docs.columns)


def unrepeated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a document of nothing else goes."""
    left = repeats.without_repeats(docs)
    # A cut may split a character of several bytes; what is left of it goes too.
    valid = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.regexp_replace(valid, "\ufffd", "")).otherwise(F.col("text"))
    left = left.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.where(F.col("text").rlike(r"\S")).select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_passages(docs, jobs.table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say how often to see each document so that all languages get the same number of tokens.

    The mix is the result weighted by ``rate``, or with each row taken ``copies``
    times. Rows are neither repeated nor dropped here: counted one by one they
    still have the languages' original shares.
    """
    return mixing.mix(docs, jobs.language_labels(spark, sf_dir), jobs.LANGUAGE_WEIGHTS)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", unrepeated_texts),
    ("benchmark decontamination", uncontaminated),
    ("mixing sources to target weights", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; each stage's result is written and read again."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
