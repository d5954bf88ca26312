"""The text operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm import (decontamination, jaccard, language, main_text, mixing, packing, quality, repeats, url_rules,
                             vector_search, warc)
from accountlens.session import work_dir

#: Share of each language in the training mix.
LANGUAGE_WEIGHTS = {"de": 0.25, "en": 0.25, "es": 0.25, "fr": 0.25}

#: URL rules of the crawl: host, path, verdict.
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every embedding whose id is divisible by 100, among all embeddings."""
    vectors = table(spark, sf_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC and report each payload as the archives give it back."""
    folder = f"{work_dir(spark, 'warc')}/archive"
    warc.write_warc(table(spark, sf_dir, "pages"), folder)
    chunks = warc.read_warc(spark, folder, keep_data=False).where("is_last")
    return chunks.select(warc.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                         "record_type", warc.page_id(F.col("refers_to")).alias("refers_to"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the crawl rules on the URL of every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, sf_dir, "pages"), rules)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, by its text, source and language, and whether it is kept."""
    judged = quality.judge(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "source", "lang", "text_quality", "site_quality", "quality", "keep")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates for every document that give all four languages the same number of tokens."""
    documents = table(spark, sf_dir, "documents")
    return mixing.document_rates(documents, language_labels(spark, sf_dir), LANGUAGE_WEIGHTS)


def language_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language, as domain, of the documents that people have labelled."""
    labelled = table(spark, sf_dir, "labels").select("doc_id").distinct()
    return table(spark, sf_dir, "documents").select("doc_id", F.col("lang").alias("domain")).join(labelled, "doc_id")


def leaked_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it lies."""
    return decontamination.find_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language.fit(documents.where(~held_out), "text", "lang", "doc_id")
    predicted = language.predict(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return main_text.extract(pages, main_text.fit(pages))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or through others."""
    return jaccard.similar_groups(table(spark, sf_dir, "documents"), size=3, percent=90)


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes and more that occur twice."""
    left = repeats.without_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in training sequences of 2048 tokens, each piece with a checksum of its tokens.

    The vocabulary file lies in ``tokenizer_dir``, by default the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(table(spark, sf_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
