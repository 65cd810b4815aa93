"""Reviews, ratings and reviewers by place, category and year, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.categories import parse_categories
from revlens.functions.predicates import rating_or_null, usable_user
from revlens.functions.time import utc_year
from revlens.operators.joins import lookup_join
from revlens.plans.business_queries import current_versions
from revlens.plans.review_queries import clean_ids, latest_reviews
from revlens.sources.workspace import checkpointed

#: A sketch of ``2 ** SKETCH_BITS`` registers is off by 1.04 / sqrt(registers), here 1.6%, on average.
SKETCH_BITS = 12
COLUMNS = {"place": ["city", "state"], "category": ["category"], "year": ["year"]}


def rating_cube(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row per combination of every subset of place, category and year.

    ``level`` names the subset.  A review counts once for each category of its
    business where the level has the category, and once elsewhere.  Distinct
    reviewers are estimated from sketches that are made once for each business
    and year and merged for all subtotals, so reviews are read and shuffled once.
    """
    latest = clean_ids(latest_reviews(reviews, ["business_id", "user_id", "stars", "created_at"]))
    stars = rating_or_null("stars")
    yearly = checkpointed(
        latest.groupBy("business_id", utc_year("created_at").alias("year")).agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum(stars).alias("stars"),
            F.count(stars).alias("n_rated"),
            F.hll_sketch_agg(F.when(usable_user("user_id"), F.col("user_id")), SKETCH_BITS).alias("reviewers"),
        )
    )
    current = current_versions(businesses, ["city", "state", "categories"])
    known = current.select("business_id", "city", "state", F.array_distinct(parse_categories("categories")).alias("categories"))
    placed = checkpointed(yearly.join(checkpointed(known), "business_id", "left").withColumn("category", F.lit(None).cast("string")))
    by_category = placed.withColumn("category", F.explode("categories"))

    levels = [subset for size in range(len(COLUMNS) + 1) for subset in combinations(COLUMNS, size)]
    parts = []
    for rows, with_category in ((placed, False), (by_category, True)):
        subsets = [s for s in levels if ("category" in s) == with_category]
        sets = [[F.col(c) for name in s for c in COLUMNS[name]] for s in subsets]
        keys = [c for name, own in COLUMNS.items() if with_category or name != "category" for c in own]
        used = F.concat_ws(",", *(F.when(F.grouping(COLUMNS[name][0]) == 0, F.lit(name)) for name in COLUMNS if COLUMNS[name][0] in keys))
        cube = rows.groupingSets(sets, *keys).agg(
            used.alias("level"),
            F.sum("n_reviews").alias("n_reviews"),
            (F.sum("stars") / F.nullif(F.sum("n_rated"), F.lit(0))).alias("avg_stars"),
            F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("approx_reviewers"),
        )
        parts.append(cube if with_category else cube.withColumn("category", F.lit(None).cast("string")))
    names = ["level", "city", "state", "category", "year", "n_reviews", "avg_stars", "approx_reviewers"]
    # The grand total of no reviews is no combination that occurs.
    return parts[0].select(*names).union(parts[1].select(*names)).where("n_reviews > 0")
