"""The corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwise.llm import decontaminate, hilbert, language_id, language_model, minhash, mixing, simhash, token_files, toxicity, url_filter, web_archive
from kilnwise.sources.tables import table_path

TOXIC_FROM = 0.3
RULES = ("block net/", "allow example.net/en/", "block example.com/de/", "allow org/fr/")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as seekable token files and list what the files hold."""
    return token_files.read_token_files(token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer_file()))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page address by rules and by the words in it."""
    return url_filter.judge_pages(_table(spark, data_dir, "pages"), [url_filter.parse_rule(r) for r in RULES])


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document's words fit between their neighbours."""
    return language_model.score_documents(_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight shards whose metadata ranges let filters skip most of them, and list their rows."""
    return hilbert.shard_along_curve(_table(spark, data_dir, "documents"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return decontaminate.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("text_key")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited version of it, and classes of near copies."""
    return minhash.fingerprint_edits(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints and the groups of near-duplicate documents."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, whose labels no model sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    return toxicity.fit(docs, labels.where(~is_held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity by a model trained on the labels that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_scores(docs, toxicity_model(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archive packages and list the records in them."""
    return web_archive.read_records(web_archive.write_packages(_table(spark, data_dir, "pages")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.with_takes(_table(spark, data_dir, "documents"), "source")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language by a model trained on the languages that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~is_held_out(F.col("doc_id"))))
    return language_id.with_language(docs.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out")), model).drop("text")
