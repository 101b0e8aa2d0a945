"""The operators applied to the standard tables: one function of ``(spark, tables_dir)`` per job.

``tables_dir`` holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as
Parquet.  ``TOKENIZER_DIR`` names the folder with the vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_bpe,
    exact_dedup,
    html_extraction,
    language_id,
    license_scan,
    near_dedup,
    packing,
    source_audit,
    substring_dedup,
    toxicity,
    url_reputation,
)

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether the document stays."""
    found = exact_dedup.find_copies(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read(spark, tables_dir, "documents"), ranks)
    decode = byte_bpe.decoder(encoded, ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    A page's outcome is known when the document its path numbers is labelled;
    it is bad when that document is toxic or of low quality.
    """
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    labels = read(spark, tables_dir, "labels")
    number = F.regexp_extract(url_reputation.url_path(F.col("url")), r"/(\d+)(?:\D|$)", 1).try_cast("bigint")
    bad = labels.select(F.col("doc_id").alias("number"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    outcomes = pages.select(url_reputation.url_host(F.col("url")).alias("host"), number.alias("number")).join(bad, "number", "left")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document; the smallest id of a group stays."""
    return near_dedup.find_near_copies(read(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document before and after cutting passages that an earlier document has."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeats(docs, keep_layout=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in pieces, placed in sequences of 2048 tokens."""
    pieces = packing.cut_documents(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training and only used to measure it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never sees the held-out labels."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted, "sentences")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, by trees trained on paragraphs of the documents."""
    model = html_extraction.fit(read(spark, tables_dir, "documents"))
    texts = html_extraction.extract_text(read(spark, tables_dir, "pages"), model)
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document, with the words in which they differ from the usual wording."""
    return license_scan.scan_licenses(read(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model that never sees the held-out documents."""
    docs = read(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def audit_source_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that set each apart."""
    return source_audit.audit_sources(read(spark, tables_dir, "documents"))
