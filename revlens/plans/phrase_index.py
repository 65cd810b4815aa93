"""Exact phrases in reviews, found through a stored index of words and their places."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.words import words
from revlens.plans.review_queries import latest_reviews


#: Reviews indexed by one task.  It sorts all of their words at once, which takes some 10 KB a review.
REVIEWS_A_FILE = 5_000


def word_places(reviews: DataFrame) -> DataFrame:
    """``word, review_id, business_id, places``: where each word stands in the latest version of each review.

    Places count the words of a text from 0.  Reviews without a text have none.
    The words of a text are sorted in its own row, so no rows have to be grouped.
    """
    latest = latest_reviews(reviews, ["business_id", "text"]).where("text is not null")
    placed = F.transform(words("text"), lambda word, place: F.struct(word.alias("word"), place.alias("place")))
    rows = latest.select("review_id", "business_id", F.array_sort(placed).alias("placed"))

    def start(entry: Column, i: Column) -> Column:
        """``i`` where the run of a word begins, else null."""
        return F.when(~entry["word"].eqNullSafe(F.get("placed", i - 1)["word"]), i)

    runs = rows.withColumn("starts", F.array_compact(F.transform("placed", start)))

    def run(first: Column, i: Column) -> Column:
        after = F.coalesce(F.get("starts", i + 1), F.size("placed"))
        return F.struct(F.get("placed", first)["word"].alias("word"), F.slice("placed", first + 1, after - first)["place"].alias("places"))

    found = runs.select("review_id", "business_id", F.explode(F.transform("starts", run)).alias("found"))
    return found.select("found.word", "review_id", "business_id", "found.places")


def write_index(reviews: DataFrame, path: str) -> None:
    """Write ``word_places`` with every file sorted by word, so a search reads only the parts that hold its words.

    Each file indexes the reviews of one task, and the index never crosses the network.
    The number of tasks grows with the reviews, so none has more words to sort than its memory holds.
    """
    files = reviews.count() // REVIEWS_A_FILE
    if files > 1:
        reviews = reviews.select("review_id", "business_id", "text", "ingested_at").repartition(files, "review_id")
    word_places(reviews).sortWithinPartitions("word", "review_id").write.parquet(path)


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """``review_id, business_id, n_matches``: reviews in which the words of ``phrase`` follow one another.

    ``n_matches`` counts the places where the phrase begins, overlapping ones
    too.  A phrase without words matches nothing.
    """
    asked = index.sparkSession.range(1).select(words(F.lit(phrase)).alias("words")).first()["words"]
    if not asked:
        return index.select("review_id", "business_id", F.lit(0).cast("long").alias("n_matches")).limit(0)
    known = list(dict.fromkeys(asked))
    lists = index.where(F.col("word").isin(known)).groupBy("review_id").agg(
        F.first("business_id").alias("business_id"),
        *[F.max(F.when(F.col("word") == word, F.col("places"))).alias(f"places_{i}") for i, word in enumerate(known)],
    )

    def begins_at(offset: int, word: str) -> Column:
        """Where the phrase would begin by the places of one of its words; null if a review lacks it."""
        return F.transform(f"places_{known.index(word)}", lambda place: place - offset)

    begins = [begins_at(offset, word) for offset, word in enumerate(asked)]
    matches = F.size(reduce(F.array_intersect, begins)).cast("long")
    found = lists.select("review_id", "business_id", F.when(F.concat(*begins).isNotNull(), matches).alias("n_matches"))
    return found.where("n_matches > 0")


def stored_index(spark: SparkSession, path: str) -> DataFrame:
    """The index that ``write_index`` stored at ``path``."""
    return spark.read.parquet(path)


PHRASE_SEARCH_SQL = r"""
WITH latest AS (
  SELECT review_id, arg_max(business_id, ingested_at) AS business_id, arg_max(struct_pack(text := text), ingested_at).text AS text
  FROM reviews GROUP BY 1),
cut AS (
  SELECT review_id, business_id,
         ' ' || array_to_string([lower(w) FOR w IN regexp_extract_all(text, '[\p{L}\p{N}]+')], '  ') || ' ' AS words
  FROM latest WHERE text IS NOT NULL)
SELECT review_id, business_id, len(string_split(words, ' very  good ')) - 1 AS n_matches
FROM cut WHERE contains(words, ' very  good ')
"""
