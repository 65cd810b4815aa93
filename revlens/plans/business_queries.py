"""Queries over the typed business table.

Business rows are versions: an id may appear several times (moves,
recategorisations, renames, exact repeats), and a few ids carry surrounding
white space.  Jobs that need one row per business clean the id and keep the
latest version; jobs about rows keep every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.categories import parse_categories
from revlens.functions.ids import is_padded, strip_id
from revlens.functions.predicates import contains_ci, known_text
from revlens.operators.aggregates import latest_per_key
from revlens.operators.tagging import encode_tagged, split_tag

CURRENT_COLUMNS = [
    "name",
    "full_address",
    "city",
    "state",
    "categories",
    "stars",
    "review_count",
    "is_open",
    "updated_at",
]


def current_versions(businesses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per cleaned id: its latest version (greatest updated_at, then smallest raw id)."""
    cols = columns or CURRENT_COLUMNS
    keep = list(dict.fromkeys(cols + ["updated_at"]))
    cleaned = businesses.select(
        strip_id("business_id").alias("_id"),
        F.col("business_id").alias("_raw_id"),
        *keep,
    )
    latest = latest_per_key(cleaned, "_id", "updated_at", "_raw_id", keep)
    return latest.select(F.col("_id").alias("business_id"), *cols)


def current_businesses(businesses: DataFrame) -> DataFrame:
    """Latest version of every business, keyed by its cleaned id."""
    return current_versions(
        businesses,
        ["name", "full_address", "city", "categories", "stars", "is_open", "updated_at"],
    )


def known_businesses(businesses: DataFrame) -> DataFrame:
    """Business rows whose address and categories are both known (not null, not ``NaN``)."""
    return businesses.where(known_text("full_address") & known_text("categories")).select(
        "business_id", "full_address", "categories"
    )


def businesses_by_address_ci(businesses: DataFrame, needle: str = "stanford") -> DataFrame:
    """Business rows whose address holds ``needle``, ignoring case."""
    return businesses.where(contains_ci("full_address", needle)).select(
        "business_id", "full_address"
    )


def businesses_by_address_typed(businesses: DataFrame, needle: str = "Palo") -> DataFrame:
    """Ids of business rows whose address holds ``needle`` (case-sensitive), in address order."""
    return (
        businesses.where(F.col("full_address").contains(needle))
        .orderBy("full_address", "business_id")
        .select("business_id")
    )


def distinct_business_rows(businesses: DataFrame) -> DataFrame:
    """One row per distinct (cleaned id, address, categories)."""
    return businesses.select(
        strip_id("business_id").alias("business_id"), "full_address", "categories"
    ).distinct()


def business_categories(businesses: DataFrame) -> DataFrame:
    """(id, category) pairs parsed from each business's latest category list."""
    latest = current_versions(businesses, ["categories"])
    return (
        latest.select("business_id", F.explode(parse_categories("categories")).alias("category"))
        .distinct()
    )


def business_version_changes(businesses: DataFrame) -> DataFrame:
    """For each later version of a business, which of address, categories, name and open flag changed.

    Versions are the distinct rows of a cleaned id (copies under a padded id
    collapse), in ``updated_at`` order; each version after the first is
    compared with the one before it, null-safely.  The window runs per
    business over its handful of versions.
    """
    tracked = ["full_address", "categories", "name", "is_open"]
    versions = businesses.select(
        strip_id("business_id").alias("business_id"), "updated_at", *tracked
    ).distinct()
    w = Window.partitionBy("business_id").orderBy("updated_at")
    compared = versions.select(
        "business_id",
        F.col("updated_at").alias("changed_at"),
        F.lag("updated_at").over(w).alias("previous_at"),
        *[(~F.col(c).eqNullSafe(F.lag(c).over(w))).alias(f"{c}_changed") for c in tracked],
    )
    return compared.where(F.col("previous_at").isNotNull()).select(
        "business_id",
        "changed_at",
        F.col("full_address_changed").alias("address_changed"),
        "categories_changed",
        "name_changed",
        F.col("is_open_changed").alias("open_changed"),
    )


def businesses_audit(businesses: DataFrame) -> DataFrame:
    """One row of data-quality figures for the business table.

    Rows; exact repeat rows; distinct cleaned ids and those with more than
    one distinct version; rows with a padded id; rows whose address is
    ``NaN``; rows whose categories are null or ``NaN``; rows without a city.
    Built as a chain of grouped aggregations -- per distinct row, per cleaned
    id, then one global row -- so no business's rows meet in one task.
    """
    flags = {
        "padded_ids": F.col("business_id") != strip_id("business_id"),
        "unknown_addresses": ~known_text("full_address"),
        "unknown_categories": ~known_text("categories"),
        "missing_cities": F.col("city").isNull(),
    }
    per_row = businesses.groupBy(*businesses.columns).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()],
    )
    per_id = per_row.groupBy(strip_id("business_id").alias("id")).agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeat_rows"),
        F.count(F.lit(1)).alias("versions"),
        *[F.sum(name).alias(name) for name in flags],
    )
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("repeat_rows"), F.lit(0)).cast("long").alias("repeat_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("versions") >= 2, 1)).alias("ids_with_versions"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in flags],
    )


def normalize_ids(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every distinct raw business id of either table with its cleaned form."""
    raw = (
        businesses.select(F.col("business_id").alias("raw_id"))
        .union(reviews.select(F.col("business_id").alias("raw_id")))
        .where(F.col("raw_id").isNotNull())
        .distinct()
    )
    return raw.select("raw_id", strip_id("raw_id").alias("clean_id"), is_padded("raw_id").alias("padded"))


def tag_and_untag_rows(businesses: DataFrame) -> DataFrame:
    """Business rows encoded as ``B`` + tab-joined text, then split back into tag and payload."""
    encoded = encode_tagged(businesses, "B", ["business_id", "full_address", "categories"])
    return split_tag(encoded)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

STRIP_SQL = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

# Latest version per cleaned id, as a CTE named "cur".
CURRENT_BUSINESSES_CTE = f"""
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {STRIP_SQL.format('business_id')} AS id,
           row_number() OVER (PARTITION BY {STRIP_SQL.format('business_id')}
                              ORDER BY updated_at DESC, business_id) AS rn
    FROM businesses)
  WHERE rn = 1
)
"""

CURRENT_BUSINESSES_SQL = "WITH " + CURRENT_BUSINESSES_CTE + """
SELECT id AS business_id, name, full_address, city, categories, stars, is_open, updated_at FROM cur
"""

KNOWN_BUSINESSES_SQL = """
SELECT business_id, full_address, categories FROM businesses
WHERE full_address IS NOT NULL AND full_address <> 'NaN' AND categories IS NOT NULL AND categories <> 'NaN'
"""

BUSINESSES_BY_ADDRESS_CI_SQL = """
SELECT business_id, full_address FROM businesses WHERE contains(lower(full_address), 'stanford')
"""

BUSINESSES_BY_ADDRESS_TYPED_SQL = """
SELECT business_id FROM businesses WHERE contains(full_address, 'Palo') ORDER BY full_address, business_id
"""

DISTINCT_BUSINESS_ROWS_SQL = f"""
SELECT DISTINCT {STRIP_SQL.format('business_id')} AS business_id, full_address, categories FROM businesses
"""

# Category names between "['" and "']", separated by "', '".
BUSINESS_CATEGORIES_CTE = CURRENT_BUSINESSES_CTE + """,
cats AS (
  SELECT DISTINCT id AS business_id, unnest(string_split(categories[3:-3], ''', ''')) AS category
  FROM cur WHERE categories LIKE '[''%'']'
)
"""

BUSINESS_CATEGORIES_SQL = "WITH " + BUSINESS_CATEGORIES_CTE + "SELECT business_id, category FROM cats"

BUSINESS_VERSION_CHANGES_SQL = f"""
WITH v AS (
  SELECT DISTINCT {STRIP_SQL.format('business_id')} AS business_id, updated_at, full_address, categories, name, is_open
  FROM businesses
),
c AS (
  SELECT business_id, updated_at AS changed_at,
         lag(updated_at) OVER w AS previous_at,
         full_address IS DISTINCT FROM lag(full_address) OVER w AS address_changed,
         categories IS DISTINCT FROM lag(categories) OVER w AS categories_changed,
         name IS DISTINCT FROM lag(name) OVER w AS name_changed,
         is_open IS DISTINCT FROM lag(is_open) OVER w AS open_changed
  FROM v WINDOW w AS (PARTITION BY business_id ORDER BY updated_at)
)
SELECT business_id, changed_at, address_changed, categories_changed, name_changed, open_changed
FROM c WHERE previous_at IS NOT NULL
"""

BUSINESSES_AUDIT_SQL = f"""
SELECT
  (SELECT count(*) FROM businesses) AS rows,
  (SELECT coalesce(sum(copies - 1), 0) FROM (SELECT count(*) AS copies FROM businesses
     GROUP BY business_id, name, full_address, city, state, categories, latitude, longitude, stars,
              review_count, is_open, updated_at)) AS repeat_rows,
  (SELECT count(DISTINCT {STRIP_SQL.format('business_id')}) FROM businesses) AS distinct_ids,
  (SELECT count(*) FROM (
     SELECT {STRIP_SQL.format('business_id')} AS id FROM (
       SELECT DISTINCT * FROM businesses) GROUP BY 1 HAVING count(*) >= 2)) AS ids_with_versions,
  (SELECT count(*) FROM businesses WHERE business_id <> {STRIP_SQL.format('business_id')}) AS padded_ids,
  (SELECT count(*) FROM businesses WHERE full_address IS NULL OR full_address = 'NaN') AS unknown_addresses,
  (SELECT count(*) FROM businesses WHERE categories IS NULL OR categories = 'NaN') AS unknown_categories,
  (SELECT count(*) FROM businesses WHERE city IS NULL) AS missing_cities
"""

NORMALIZE_IDS_SQL = f"""
SELECT raw_id, {STRIP_SQL.format('raw_id')} AS clean_id, raw_id <> {STRIP_SQL.format('raw_id')} AS padded
FROM (SELECT business_id AS raw_id FROM businesses UNION SELECT business_id FROM reviews)
WHERE raw_id IS NOT NULL
"""

TAG_AND_UNTAG_ROWS_SQL = """
SELECT 'B' AS tag,
       coalesce(business_id, 'NaN') || chr(9) || coalesce(full_address, 'NaN') || chr(9)
       || coalesce(categories, 'NaN') AS payload
FROM businesses
"""
