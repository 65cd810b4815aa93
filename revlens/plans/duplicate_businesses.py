"""Businesses listed twice under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import lookup_join
from revlens.operators.near_strings import partner_keys, segment_keys
from revlens.plans.business_queries import CURRENT_BUSINESSES_CTE, current_versions
from revlens.sources.workspace import checkpointed

#: Addresses that share a part are compared directly up to this number; more are split by name first.
SHARED_PART = 50


def _plain(text: str) -> Column:
    """Lower-cased, with single spaces."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[\x00-\x20]+", " "))


def duplicate_businesses(businesses: DataFrame, max_edits: int = 2) -> DataFrame:
    """``id_a, id_b, name_edits, address_edits``: two ids whose names and addresses are nearly the same.

    Both may differ by ``max_edits`` characters; case and spacing do not count.
    Businesses without a name or a known address take no part.  Businesses are
    compared if their addresses share an unchanged part; where many do, as in a
    large building, if their names share one as well.
    """
    current = current_versions(businesses, ["name", "full_address"])
    plain = current.select("business_id", _plain("name").alias("name"), _plain("full_address").alias("address"))
    rows = checkpointed(plain.where("name != '' and address not in ('', 'nan')"))

    own = rows.withColumn("part", F.explode(F.array_distinct(segment_keys(F.col("address"), max_edits))))
    partners = rows.withColumn("part", F.explode(partner_keys(F.col("address"), max_edits)))
    sizes = partners.groupBy("part").agg(F.count(F.lit(1)).alias("sharing")).where(F.col("sharing") > SHARED_PART)
    crowded = checkpointed(sizes.select("part", F.lit(True).alias("crowded")))

    def keyed(side: DataFrame, name_keys: Column) -> DataFrame:
        marked = lookup_join(side, crowded, "part", "left")
        names = F.when(F.col("crowded"), name_keys).otherwise(F.array(F.lit(0).cast("long")))
        return marked.select("part", F.explode(names).alias("name_part"), "business_id", "name", "address")

    one = keyed(own, F.array_distinct(segment_keys(F.col("name"), max_edits)))
    two = keyed(partners, partner_keys(F.col("name"), max_edits)).toDF("part", "name_part", "other_id", "other_name", "other_address")
    edits = {
        "name_edits": F.levenshtein("name", "other_name", max_edits),
        "address_edits": F.levenshtein("address", "other_address", max_edits),
    }
    near = (F.col("business_id") < F.col("other_id")) & (edits["name_edits"] >= 0) & (edits["address_edits"] >= 0)
    met = one.join(two, (one["part"] == two["part"]) & (one["name_part"] == two["name_part"]) & near)
    return met.select(
        F.col("business_id").alias("id_a"), F.col("other_id").alias("id_b"), *(v.alias(k) for k, v in edits.items())
    ).distinct()


DUPLICATE_BUSINESSES_SQL = "WITH " + CURRENT_BUSINESSES_CTE + r""",
plain AS (
  SELECT id, trim(regexp_replace(lower(name), '[\x00-\x20]+', ' ', 'g')) AS name,
         trim(regexp_replace(lower(full_address), '[\x00-\x20]+', ' ', 'g')) AS address FROM cur),
used AS (SELECT * FROM plain WHERE name <> '' AND address NOT IN ('', 'nan'))
SELECT a.id AS id_a, b.id AS id_b, CAST(levenshtein(a.name, b.name) AS INTEGER) AS name_edits,
       CAST(levenshtein(a.address, b.address) AS INTEGER) AS address_edits
FROM used a JOIN used b ON a.id < b.id AND abs(length(a.name) - length(b.name)) <= 2
  AND abs(length(a.address) - length(b.address)) <= 2
WHERE levenshtein(a.name, b.name) <= 2 AND levenshtein(a.address, b.address) <= 2
"""
