"""Queries over the raw ``::`` dump: counts, lookups, rankings and audits.

All of them start from :mod:`revlens.sources.dump`, which splits every line
into positional fields and counts the fields that remain after trailing empty
ones are dropped; a line is well-formed with at least 24.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.ids import strip_id
from revlens.functions.numbers import parse_rating
from revlens.operators.joins import lookup_join
from revlens.sources import dump as D


def parse_dump_fields(dump: DataFrame, sep: str = D.SEPARATOR) -> DataFrame:
    """Every line as its array of fields and the number of fields that count."""
    return D.parse_lines(dump, sep).select("line_id", "fields", "n_fields")


def line_validation(dump: DataFrame) -> DataFrame:
    """Accepted or rejected, with the first reason that applies, for every line."""
    return D.classify(dump).select(
        "line_id", "type", F.col("reason").isNull().alias("valid"), "reason"
    )


def kind_count(dump: DataFrame, kind: str) -> DataFrame:
    """Number of well-formed lines of one kind (exact match); no row when there are none."""
    rows = D.named(D.well_formed(dump), "type").where(F.col("type") == F.lit(kind))
    return rows.groupBy("type").agg(F.count(F.lit(1)).alias("n"))


def kind_counts(dump: DataFrame) -> DataFrame:
    """Number of well-formed lines per distinct kind value, compared exactly."""
    rows = D.named(D.well_formed(dump), "type")
    return rows.groupBy("type").agg(F.count(F.lit(1)).alias("n"))


def kind_counts_ci(dump: DataFrame, kinds: tuple[str, ...] = D.KINDS) -> DataFrame:
    """Number of well-formed lines per kind, ignoring the case of the kind."""
    rows = D.named(D.well_formed(dump), "type").select(F.lower("type").alias("type"))
    return rows.where(F.col("type").isin(*kinds)).groupBy("type").agg(F.count(F.lit(1)).alias("n"))


def dump_line_audit(dump: DataFrame) -> DataFrame:
    """One row: lines read, blank, too short and well-formed."""
    parsed = D.parse_lines(dump)
    blank = F.col("line") == F.lit("")
    short = ~blank & (F.col("n_fields") < D.MIN_FIELDS)
    formed = F.col("n_fields") >= D.MIN_FIELDS
    return parsed.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.count(F.when(short, 1)).alias("short_lines"),
        F.count(F.when(formed, 1)).alias("well_formed"),
    )


def businesses_by_address(dump: DataFrame, needle: str = "Palo") -> DataFrame:
    """Ids of business lines whose address holds ``needle`` (case-sensitive), in address order."""
    rows = D.named(D.well_formed(dump), "type", "business_id", "full_address")
    hits = rows.where((F.col("type") == F.lit("business")) & F.col("full_address").contains(needle))
    return hits.orderBy("full_address", "business_id").select("business_id")


def review_ratings(dump: DataFrame, strip: bool) -> DataFrame:
    """``business_id, stars`` of well-formed review lines; a rating that is not a number fails."""
    rows = D.named(D.well_formed(dump), "type", "business_id", "stars").where(
        F.col("type") == F.lit("review")
    )
    bid = strip_id("business_id") if strip else F.col("business_id")
    return rows.select(bid.alias("business_id"), parse_rating("stars", "review stars").alias("stars"))


def dump_means(dump: DataFrame, strip: bool) -> DataFrame:
    """Mean rating per business id over review lines (NaN if any rating is NaN)."""
    return review_ratings(dump, strip).groupBy("business_id").agg(F.avg("stars").alias("avg_stars"))


def top_rated(dump: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` business ids (as written) with the highest mean rating; NaN ranks first."""
    means = dump_means(dump, strip=False)
    return means.orderBy(F.desc("avg_stars"), "business_id").limit(k)


def known_dump_businesses(dump: DataFrame) -> DataFrame:
    """Business lines with a known address and categories, id stripped."""
    rows = D.named(D.well_formed(dump), "type", "business_id", "full_address", "categories")
    return rows.where(
        (F.col("type") == F.lit("business"))
        & (F.col("full_address") != F.lit("NaN"))
        & (F.col("categories") != F.lit("NaN"))
    ).select(strip_id("business_id").alias("business_id"), "full_address", "categories")


def top_rated_details(means: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Means joined to known business lines, de-duplicated, then the best ``k``.

    The join comes before the cut, so a business with two addresses appears
    twice and the ten rows are the best ten joined rows.
    """
    joined = businesses.join(means, "business_id").distinct()
    return joined.orderBy(
        F.desc("avg_stars"), "business_id", "full_address", "categories"
    ).limit(k).select("business_id", "full_address", "categories", "avg_stars")


def business_address_lookup(dump: DataFrame) -> DataFrame:
    """Stripped business id -> stripped address of its last business line in read order.

    Read order is ``line_id``, or ``read_order`` for dumps read from text files.
    """
    order = D.READ_ORDER if D.READ_ORDER in dump.columns else "line_id"
    parsed = D.well_formed(dump)
    rows = parsed.where(D.field("type") == F.lit("business")).select(
        F.col(order).alias("_order"),
        strip_id(D.field("business_id")).alias("business_id"),
        strip_id(D.field("full_address")).alias("full_address"),
    )
    return rows.groupBy("business_id").agg(F.max_by("full_address", "_order").alias("full_address"))


def reviews_by_location(dump: DataFrame, needle: str = "stanford") -> DataFrame:
    """User ids and texts of review or business lines whose business sits at ``needle``.

    The lookup keeps the last address per business and tests it afterwards,
    so a business that moved away no longer matches.  The probe id is taken as
    written.  The located businesses are measured and broadcast when small, so
    the probe lines (with their long texts) are never shuffled for the join.
    """
    return reviews_by_location_split(dump, dump, needle)


def reviews_by_location_split(probe_dump: DataFrame, lookup_dump: DataFrame, needle: str) -> DataFrame:
    """``reviews_by_location`` with the probe and lookup sides read separately.

    The job observes the probe side's scan to count every line read; keeping
    the lookup on its own scan keeps that count exact.
    """
    dump = probe_dump
    lookup = business_address_lookup(lookup_dump)
    located = lookup.where(F.lower("full_address").contains(needle.lower())).select("business_id")
    probe = D.named(D.well_formed(dump), "type", "business_id", "user_id", "text").where(
        F.lower("type").isin("review", "business")
        & (F.col("user_id") != F.lit("NaN"))
        & (F.col("user_id") != F.lit(""))
    )
    return lookup_join(probe, located, "business_id", "left_semi").select("user_id", "text")


RECORD_COLUMNS = [
    "line_id",
    "type",
    "business_id",
    "user_id",
    "full_address",
    "categories",
    "text",
    "stars",
]


def ingest_rows(dump: DataFrame) -> DataFrame:
    """Every line once, as a typed record or a quarantined line, tagged with its target ``table``.

    Accepted lines go to the table of their kind with the typed record columns;
    rejected lines go to ``quarantine`` with the raw line and the reason.  One
    pass over the dump feeds all four tables.
    """
    classified = D.classify(dump)
    typed = D.typed_record_columns()
    accepted = F.col("reason").isNull()
    return classified.select(
        F.when(accepted, F.col("type")).otherwise(F.lit("quarantine")).alias("table"),
        "line_id",
        *[
            F.when(accepted, typed[c]).alias(c)
            for c in RECORD_COLUMNS
            if c != "line_id"
        ],
        F.when(~accepted, F.col("line")).alias("line"),
        "reason",
    )


def ingest_records(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed records, quarantined lines with their reason)."""
    classified = D.classify(dump)
    accepted = D.typed_records(classified)
    quarantine = classified.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return accepted, quarantine


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

# Dump lines split on '::' with the count of fields left after trailing empty ones.
PARSED_DUMP_CTE = r"""
parsed AS (
  SELECT line_id, line, f,
         len(f) - coalesce(list_position(list_reverse(list_transform(f, lambda x: x <> '')), true) - 1,
                           len(f)) AS n_fields
  FROM (SELECT line_id, line, string_split(line, '::') AS f FROM dump_lines)
),
formed AS (SELECT * FROM parsed WHERE n_fields >= 24)
"""

STRIP_SQL = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

PARSE_DUMP_FIELDS_SQL = "WITH " + PARSED_DUMP_CTE + """
SELECT line_id, f AS fields, CAST(n_fields AS INTEGER) AS n_fields FROM parsed
"""

LINE_VALIDATION_SQL = "WITH " + PARSED_DUMP_CTE + r""",
classified AS (
  SELECT line_id,
         CASE WHEN n_fields >= 23 THEN f[23] END AS type,
         CASE WHEN line = '' THEN 'blank'
              WHEN n_fields < 24 THEN 'short'
              WHEN f[23] NOT IN ('business', 'review', 'user') THEN 'unknown_kind'
              WHEN f[23] = 'review' AND NOT (regexp_full_match(f[21], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                              OR f[21] = 'NaN') THEN 'bad_stars'
         END AS reason
  FROM parsed
)
SELECT line_id, type, reason IS NULL AS valid, reason FROM classified
"""


def kind_count_sql(kind: str) -> str:
    """DuckDB count of well-formed lines of one kind."""
    return "WITH " + PARSED_DUMP_CTE + f"""
SELECT f[23] AS type, count(*) AS n FROM formed WHERE f[23] = '{kind}' GROUP BY f[23]
"""


REVIEW_COUNT_SQL = kind_count_sql("review")
BUSINESS_COUNT_SQL = kind_count_sql("business")
USER_COUNT_SQL = kind_count_sql("user")

KIND_COUNTS_SQL = "WITH " + PARSED_DUMP_CTE + """
SELECT f[23] AS type, count(*) AS n FROM formed GROUP BY f[23]
"""

KIND_COUNTS_CI_SQL = "WITH " + PARSED_DUMP_CTE + """
SELECT lower(f[23]) AS type, count(*) AS n FROM formed
WHERE lower(f[23]) IN ('review', 'business', 'user') GROUP BY lower(f[23])
"""

DUMP_LINE_AUDIT_SQL = "WITH " + PARSED_DUMP_CTE + """
SELECT count(*) AS lines_read,
       count(*) FILTER (WHERE line = '') AS blank_lines,
       count(*) FILTER (WHERE line <> '' AND n_fields < 24) AS short_lines,
       count(*) FILTER (WHERE n_fields >= 24) AS well_formed
FROM parsed
"""

BUSINESSES_BY_ADDRESS_SQL = "WITH " + PARSED_DUMP_CTE + """
SELECT f[3] AS business_id FROM formed
WHERE f[23] = 'business' AND contains(f[4], 'Palo')
ORDER BY f[4], f[3]
"""

TOP_RATED_SQL = "WITH " + PARSED_DUMP_CTE + """
SELECT f[3] AS business_id, avg(CAST(f[21] AS DOUBLE)) AS avg_stars
FROM formed WHERE f[23] = 'review'
GROUP BY f[3] ORDER BY avg_stars DESC, business_id LIMIT 10
"""

TOP_RATED_DETAILS_SQL = "WITH " + PARSED_DUMP_CTE + f""",
means AS (
  SELECT {STRIP_SQL.format('f[3]')} AS business_id, avg(CAST(f[21] AS DOUBLE)) AS avg_stars
  FROM formed WHERE f[23] = 'review' GROUP BY 1
),
biz AS (
  SELECT {STRIP_SQL.format('f[3]')} AS business_id, f[4] AS full_address, f[11] AS categories
  FROM formed WHERE f[23] = 'business' AND f[4] <> 'NaN' AND f[11] <> 'NaN'
)
SELECT DISTINCT b.business_id, b.full_address, b.categories, m.avg_stars
FROM biz b JOIN means m USING (business_id)
ORDER BY avg_stars DESC, business_id, full_address, categories LIMIT 10
"""

BUSINESS_ADDRESS_LOOKUP_SQL = "WITH " + PARSED_DUMP_CTE + f""",
biz AS (
  SELECT line_id, {STRIP_SQL.format('f[3]')} AS business_id, {STRIP_SQL.format('f[4]')} AS full_address
  FROM formed WHERE f[23] = 'business'
)
SELECT business_id, arg_max(full_address, line_id) AS full_address FROM biz GROUP BY business_id
"""

REVIEWS_BY_LOCATION_SQL = "WITH " + PARSED_DUMP_CTE + f""",
biz AS (
  SELECT line_id, {STRIP_SQL.format('f[3]')} AS business_id, {STRIP_SQL.format('f[4]')} AS full_address
  FROM formed WHERE f[23] = 'business'
),
lookup AS (SELECT business_id, arg_max(full_address, line_id) AS full_address FROM biz GROUP BY 1)
SELECT f[9] AS user_id, f[2] AS text FROM formed
WHERE lower(f[23]) IN ('review', 'business') AND f[9] NOT IN ('NaN', '')
  AND f[3] IN (SELECT business_id FROM lookup WHERE contains(lower(full_address), 'stanford'))
"""

INGEST_DUMP_SQL = "WITH " + PARSED_DUMP_CTE + r""",
accepted AS (
  SELECT * FROM formed
  WHERE f[23] IN ('business', 'review', 'user')
    AND (f[23] <> 'review' OR regexp_full_match(f[21], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR f[21] = 'NaN')
)
SELECT line_id, f[23] AS type,
       """ + STRIP_SQL.format("f[3]") + """ AS business_id,
       """ + STRIP_SQL.format("f[9]") + """ AS user_id,
       f[4] AS full_address, f[11] AS categories, f[2] AS text,
       CASE WHEN f[23] = 'review' THEN CAST(f[21] AS DOUBLE) END AS stars
FROM accepted
"""
