"""Text quality by a character n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of ``ORDER`` characters.
Its counts are Spark tables keyed by n-gram: the n-grams of all documents with
their count in trusted text, joined with the totals of their contexts and with
the probabilities of the next shorter order.  The finished table is cut into
shards of bounded size that the Python workers memory-map to score whole texts.

A document is rejected if its perplexity lies far above those of trusted
documents in its language, measured by their quartiles.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import lookup_join
from revlens.sources.workspace import checkpointed

ORDER = 4
#: Characters are folded to this many bits: the first half as they are, the rest modulo.
SYMBOL_BITS = 12
#: N-grams in one shard of the model, 16 bytes each.
SHARD_NGRAMS = 2_000_000
#: Characters scored or counted together.
CHUNK_CHARS = 1 << 20
#: How many interquartile ranges above the upper quartile a log-perplexity may lie.
FENCE = 4.0
#: A language's quartile distance counts as if so many texts with that of all languages belonged to it.
STEADYING_TEXTS = 20
#: A text is judged as if this many more characters of middling surprise belonged to it: a few words prove little.
STEADYING_CHARS = 60


def ngrams(texts: list[str]) -> np.ndarray:
    """Packed n-gram ending at each character; text beginnings are padded with zeros."""
    half = 1 << (SYMBOL_BITS - 1)
    padding = "\0" * (ORDER - 1)
    codes = np.frombuffer((padding + padding.join(texts)).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbols = np.where(codes < half, codes, half + codes % half).astype(np.int64)
    lengths = np.array([len(t) for t in texts])
    ends = np.repeat(np.arange(1, len(texts) + 1) * (ORDER - 1), lengths) + np.arange(lengths.sum())
    packed = np.zeros(len(ends), dtype=np.int64)
    for back in range(ORDER - 1, -1, -1):
        packed = (packed << SYMBOL_BITS) | symbols[ends - back]
    return packed


def _runs(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    first, part, size = 0, [], 0
    for i, text in enumerate(texts):
        if part and size + len(text or "") > CHUNK_CHARS:
            yield first, part
            first, part, size = i, [], 0
        part.append(text or "")
        size += len(part[-1])
    if part:
        yield first, part


def count_ngrams(docs: DataFrame, trusted: str = "trusted", text: str = "text") -> DataFrame:
    """``ngram, n``: every n-gram of all documents with its count in trusted ones, maybe zero."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for flag in (True, False):
                for _, part in _runs(batch[text][batch[trusted] == flag].tolist()):
                    grams, n = np.unique(ngrams(part), return_counts=True)
                    found.append((grams, n * flag))
            if found:
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n for _, n in found]), minlength=len(grams))
                yield pd.DataFrame({"ngram": grams, "n": n.astype(np.int64)})

    partial = docs.select(text, trusted).mapInPandas(count, "ngram long, n long")
    return partial.groupBy("ngram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts of n-grams seen once, twice and more often, from the counts of counts."""
    seen = {r["n"]: r["types"] for r in counts.where("n between 1 and 4").groupBy("n").agg(F.count(F.lit(1)).alias("types")).collect()}
    n = [float(seen.get(i, 0)) for i in range(5)]
    if not n[1] or not n[2]:
        return [0.5, 0.5, 0.5]
    y = n[1] / (n[1] + 2 * n[2])
    raw = [k - (k + 1) * y * (n[k + 1] / n[k] if n[k] else 0) for k in (1, 2, 3)]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1)]


def probabilities(counts: DataFrame) -> DataFrame:
    """``ngram, log_p`` of the last character given those before, for every n-gram of ``counts``."""
    tables = [checkpointed(counts)]
    for order in range(ORDER - 1, 0, -1):
        # Shorter n-grams count the different characters seen before them.
        suffix = F.col("ngram").bitwiseAND(F.lit((1 << (SYMBOL_BITS * order)) - 1))
        tables.append(checkpointed(tables[-1].groupBy(suffix.alias("ngram")).agg(F.count_if(F.col("n") > 0).alias("n"))))
    lower: DataFrame | None = None
    for order, table in enumerate(reversed(tables), 1):
        once, twice, more = _discounts(table)
        n = F.col("n")
        cut = F.when(n == 0, 0.0).when(n == 1, once).when(n == 2, twice).otherwise(more)
        context = F.shiftright("ngram", SYMBOL_BITS)
        rows = table.select("ngram", "n", cut.alias("cut"), context.alias("context"))
        totals = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("freed"))
        rows = rows.join(totals, "context")
        if lower is None:
            shorter = F.lit(1.0 / (1 << SYMBOL_BITS))
        else:
            suffix = F.col("ngram").bitwiseAND(F.lit((1 << (SYMBOL_BITS * (order - 1))) - 1))
            rows = rows.withColumn("suffix", suffix).join(lower, "suffix")
            shorter = F.col("p_lower")
        seen = F.col("total") > 0
        p = F.when(seen, (n - F.col("cut") + F.col("freed") * shorter) / F.col("total")).otherwise(shorter)
        lower = rows.select(F.col("ngram").alias("suffix"), p.alias("p_lower"))
    return lower.select(F.col("suffix").alias("ngram"), F.log("p_lower").alias("log_p"))


def share_model(model: DataFrame) -> list[str]:
    """Hand the model to all executors as files of at most about ``SHARD_NGRAMS`` n-grams each."""
    kept = checkpointed(model)
    spark = kept.sparkSession
    shards = -(-kept.count() // SHARD_NGRAMS)
    folder = os.path.realpath(tempfile.mkdtemp())
    names = []
    for shard in range(shards):
        rows = kept.where(F.pmod(F.xxhash64("ngram"), F.lit(shards)) == shard).toArrow()
        grams, log_p = rows["ngram"].to_numpy(), rows["log_p"].to_numpy()
        order = np.argsort(grams)
        names.append(f"ngrams-{uuid.uuid4().hex}.npy")
        path = os.path.join(folder, names[-1])
        np.save(path, np.stack([grams[order], log_p[order].view(np.int64)]))
        spark.sparkContext.addFile(path)
    return names


def log_perplexity(docs: DataFrame, shards: list[str], text: str = "text") -> DataFrame:
    """``docs`` with ``log_perplexity``, the mean surprise per character; null for empty texts."""

    @F.pandas_udf("double")
    def surprise(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = [np.load(SparkFiles.get(name), mmap_mode="r") for name in shards]
        for batch in batches:
            out = np.full(len(batch), np.nan)
            for first, part in _runs(batch.tolist()):
                grams = ngrams(part)
                log_p = np.zeros(len(grams))
                for keys, values in tables:
                    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
                    log_p += np.where(keys[at] == grams, values.view(np.float64)[at], 0)
                lengths = np.array([len(t) for t in part])
                filled = np.flatnonzero(lengths)
                if len(filled):
                    starts = (np.cumsum(lengths) - lengths)[filled]
                    out[first + filled] = -np.add.reduceat(log_p, starts) / lengths[filled]
            yield pd.Series(out).astype("Float64").where(~np.isnan(out))

    return docs.withColumn("log_perplexity", surprise(F.col(text)))


def _for_counting(doc_id: Column) -> Column:
    """Half of the trusted documents are counted, the others set the limits."""
    return F.pmod(F.xxhash64(F.lit(3), doc_id), F.lit(2)) == 0


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, text_hash, perplexity, limit, keep``, one row per document.

    Documents labelled of good quality are trusted.  The limit of a language
    comes from the quartiles of its trusted documents that were not counted,
    their distance drawn towards that of all languages if they are few; a
    language without any takes that of all languages together.  Empty texts are
    not kept.  With no trusted document at all, every text that is not empty is.
    """
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    marked = lookup_join(
        docs.select("doc_id", "lang", "text"), good.withColumn("good", F.lit(True)), "doc_id", "left"
    ).withColumn("good", F.col("good").isNotNull())
    counted = marked.withColumn("trusted", F.col("good") & _for_counting(F.col("doc_id")))
    model = share_model(probabilities(count_ngrams(counted)))
    narrow = log_perplexity(marked, model).select(
        "doc_id", "lang", F.xxhash64("text").alias("text_hash"), "good", "log_perplexity", F.char_length("text").alias("n_chars")
    )
    scored = checkpointed(narrow)
    reference = scored.where(F.col("good") & ~_for_counting(F.col("doc_id")) & F.col("log_perplexity").isNotNull())
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75, 0.5], 10_000)
    low, high, centre = reference.agg(quartiles.alias("q")).first()["q"] or (0.0, float("inf"), 0.0)
    texts = F.approx_count_distinct("text_hash")
    distance = (F.col("texts") * (F.col("q")[1] - F.col("q")[0]) + STEADYING_TEXTS * (high - low)) / (F.col("texts") + STEADYING_TEXTS)
    by_language = (
        reference.groupBy("lang")
        .agg(quartiles.alias("q"), texts.alias("texts"))
        .select("lang", (F.col("q")[1] + FENCE * distance).alias("log_limit"), F.col("q")[2].alias("middle"))
    )
    log_limit = F.coalesce("log_limit", F.lit(high + FENCE * (high - low)))
    middle = F.coalesce("middle", F.lit(centre))
    steadied = (F.col("log_perplexity") * F.col("n_chars") + middle * STEADYING_CHARS) / (F.col("n_chars") + STEADYING_CHARS)
    return (
        lookup_join(scored, by_language, "lang", "left")
        .select(
            "doc_id",
            "lang",
            "text_hash",
            F.exp("log_perplexity").alias("perplexity"),
            F.exp(log_limit).alias("limit"),
            F.coalesce(steadied <= log_limit, F.lit(False)).alias("keep"),
        )
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text passes the limit of its language, all columns kept."""
    rejected = judged(docs, labels).where(~F.col("keep")).select(
        F.xxhash64("doc_id", "lang").alias("row_hash"), "text_hash"
    )
    named = docs.select(
        F.struct("*").alias("doc"), F.xxhash64("doc_id", "lang").alias("row_hash"), F.xxhash64("text").alias("text_hash")
    )
    return lookup_join(named, rejected.distinct(), ["row_hash", "text_hash"], "left_anti").select("doc.*")
