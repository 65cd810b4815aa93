"""The operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    block_topk,
    bpe,
    html_text,
    lexical,
    licences,
    minhash,
    mixing,
    order_minhash,
    quality,
    spelling,
    token_files,
    toxicity,
)
from revlens.llm.near_texts import document_classes
from revlens.sources.workspace import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in an order that gives each source its target share at every point."""
    return mixing.mixed(_table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    pages = html_text.extracted(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and its likeness to an edited copy and to the next document."""
    return minhash.edited_likeness(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = block_topk.whole_numbers(_table(spark, data_dir, "embeddings"))
    return block_topk.top_scores(vectors, F.col("vec_id") % 50 == 0, k=5)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"))
    return toxicity.scored(docs.select("doc_id", "text"), model).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    tokens = bpe.round_trip(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return bpe.token_digests(tokens).drop("text", "ids", "decoded")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return licences.licence_scan(docs).select("doc_id", "licence.*")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    verdicts = quality.judged(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return verdicts.drop("text_hash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document: ``doc_id, class_id``."""
    docs = _table(spark, data_dir, "documents")
    return document_classes(docs, order_minhash.near_duplicate_classes(docs))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as Parquet and describe every document from the files.

    Columns: ``doc_id, start, n_tokens, ids_crc32``.
    """
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, data_dir, "documents"), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), token_files.ids_crc32(F.col("ids")).alias("ids_crc32")
    )


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the documents with the more frequent spelling one edit away."""
    return spelling.spelling_forms(spelling.word_counts(_table(spark, data_dir, "documents")))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical.top_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
