"""Predicting a review's star rating from its text.

A Spark ML pipeline: the text is split into lower-cased words (maximal runs
of Unicode letters and digits), words and word pairs are hashed into a sparse
term-frequency vector, weighted by inverse document frequency, and a
multinomial naive Bayes model learns the five star levels.  Training is two
passes of aggregations over the training rows (document frequencies, then
per-class term sums), so it scales with the cluster; scoring is a map over the
rows to score.  Everything is deterministic: no sampling and no random seeds.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.time import before
from revlens.functions.words import SEPARATOR_RUN

TRAIN_BEFORE = "2024-01-01"
STAR_LEVELS = (1, 2, 3, 4, 5)
NUM_FEATURES = 1 << 18
SMOOTHING = 0.3
#: Tasks that sum up terms by star level; each sends a number for every term and level to one place.
SUM_TASKS = 32


def usable(reviews: DataFrame) -> DataFrame:
    """Rows with text and a whole-star rating 1-5."""
    return reviews.where(
        F.col("text").isNotNull() & F.col("stars").isin(*[float(s) for s in STAR_LEVELS])
    )


def split_by_time(reviews: DataFrame, train_before: str = TRAIN_BEFORE) -> tuple[DataFrame, DataFrame]:
    """(training rows written before the cut, rows to score written on or after it)."""
    rows = usable(reviews)
    older = before("created_at", train_before)
    return rows.where(older), rows.where(~older)


def featurizer() -> PipelineModel:
    """Text -> hashed counts of words and word pairs (no fitting needed)."""
    tokens = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=SEPARATOR_RUN, toLowercase=True, minTokenLength=1
    )
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    terms = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES)
    return PipelineModel(stages=[tokens, pairs, terms, tf])


def train(training: DataFrame) -> PipelineModel:
    """Fit IDF weights and the naive Bayes model on the training rows.

    The hashed counts feed two passes (IDF, then the class sums), so they are
    computed once and kept; when the input arrives in fewer partitions than
    the cluster has cores, the rows are spread out first so the text work runs
    in parallel.  The class sums are made in few tasks, however many partitions
    there are, as those of all tasks meet in one.
    """
    spark = training.sparkSession
    rows = training.select("text", (F.col("stars").cast("double") - 1.0).alias("label"))
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    counts = featurizer().transform(rows).select("label", "tf").persist()
    try:
        idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2).fit(counts)
        bayes = NaiveBayes(
            featuresCol="features", labelCol="label", smoothing=SMOOTHING, modelType="multinomial"
        ).fit(idf.transform(counts).coalesce(min(cores, SUM_TASKS)))
    finally:
        counts.unpersist()
    return PipelineModel(stages=[*featurizer().stages, idf, bayes])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``review_id, predicted`` (whole stars) for every row, repeats kept."""
    scored = model.transform(rows.select("review_id", "text"))
    return scored.select("review_id", (F.col("prediction") + 1).cast("int").alias("predicted"))


def star_rating_from_text(reviews: DataFrame, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Train on reviews written before ``train_before`` and predict whole stars for the newer ones."""
    training, scoring = split_by_time(reviews, train_before)
    if training.limit(1).count() == 0:
        raise ValueError(f"no usable reviews written before {train_before} to learn from")
    return predict(train(training), scoring)


def evaluate(reviews: DataFrame, train_before: str = TRAIN_BEFORE) -> dict:
    """Train, score every held-out row, and compare with the most-common-label baseline.

    Returns the exact-hit share and mean absolute error of the model and of
    always predicting the most common training label, judged against stars.
    """
    training, scoring = split_by_time(reviews, train_before)
    mode_row = training.groupBy("stars").count().orderBy(F.desc("count"), "stars").first()
    mode = int(mode_row["stars"]) if mode_row else 5
    model = train(training)
    scored = model.transform(scoring.select("text", "stars")).select(
        F.col("stars").cast("int").alias("stars"), (F.col("prediction") + 1).cast("int").alias("predicted")
    )
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("stars")).cast("double")).alias("hits"),
        F.avg(F.abs(F.col("predicted") - F.col("stars"))).alias("mae"),
        F.avg((F.lit(mode) == F.col("stars")).cast("double")).alias("base_hits"),
        F.avg(F.abs(F.lit(mode) - F.col("stars"))).alias("base_mae"),
    ).first()
    return {
        "n_train": training.count(),
        "n_scored": stats["n"],
        "hits": stats["hits"],
        "mae": stats["mae"],
        "baseline_hits": stats["base_hits"],
        "baseline_mae": stats["base_mae"],
    }
