"""Builds a tokenised training corpus from the documents of a data folder.

Each stage takes the session, the documents that the stage before kept and the
data folder.  ``run`` writes every stage's result as Parquet to the shared folder
and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import bpe, mixing, order_minhash, quality, toxicity
from revlens.llm.near_texts import one_per_class
from revlens.sources.workspace import fresh_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for good text of their language."""
    return quality.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below the threshold."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = toxicity.scored(docs.select(F.struct("*").alias("doc")), model, "doc.text")
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return one_per_class(docs, order_minhash.near_duplicate_classes(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with ``mix_slot`` and ``mix_place``, by which each source's share stays steady.

    Files are not read back in the order of their names, so only these columns keep the order.
    """
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document with its place in the mix, and whether they decode to its text."""
    tokens = bpe.round_trip(docs.select("doc_id", "lang", "source", "text", "mix_slot", "mix_place"))
    return tokens.select(
        "doc_id",
        "lang",
        "source",
        "mix_slot",
        "mix_place",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


STAGES = [
    ("quality classifier", keep_good_text),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
