"""Parser for the raw ``::``-delimited dump.

Each dump line is one record of up to 24 positional fields separated by a
multi-character delimiter, with no quoting or escaping.  Fields are split left
to right at every delimiter, keeping empty fields; trailing empty fields are
then not counted, so a line ending in the delimiter is one field short.  A
line is well-formed when at least 24 fields remain.

All of it is built from JVM string and array functions, so parsing stays in
whole-stage generated code and runs wherever the lines are.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.ids import strip_id
from revlens.functions.numbers import DECIMAL_PATTERN, reads_as_number
from revlens.sources.fs import list_names
from revlens.sources.tables import dump_lines

SEPARATOR = "::"
READ_ORDER = "read_order"
MIN_FIELDS = 24
KINDS = ("business", "review", "user")

# 0-based positions of the fields the jobs read.
POSITIONS = {
    "votes": 0,
    "text": 1,
    "business_id": 2,
    "full_address": 3,
    "review_date": 4,
    "name": 5,
    "city": 6,
    "state": 7,
    "user_id": 8,
    "review_id": 9,
    "categories": 10,
    "latitude": 11,
    "longitude": 12,
    "review_count": 13,
    "is_open": 14,
    "neighbourhoods": 15,
    "average_stars": 16,
    "fans": 17,
    "stars": 20,
    "type": 22,
}


def read_text_dump(spark: SparkSession, path: str) -> DataFrame:
    """Raw dump text files (a file, a folder or a glob) as ``line_id, line, read_order``.

    ``line_id`` is unique; ``read_order`` sorts lines in read order -- files
    by path, then split start, then position -- however the splits are
    packed into tasks.  Jobs where a later line wins order by ``read_order``
    when it is present.  A line ends at a line feed only.
    """
    seq = F.monotonically_increasing_id()
    return spark.read.option("lineSep", "\n").text(path).select(
        seq.alias("line_id"),
        F.col("value").alias("line"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            seq.alias("position"),
        ).alias(READ_ORDER),
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """The dump of a data folder: its dump table, or raw text if it holds no Parquet tables."""
    if any(name.endswith(".parquet") for name in list_names(spark, path)):
        return dump_lines(spark, path)
    return read_text_dump(spark, path)


def split_fields(line: Column, sep: str = SEPARATOR) -> Column:
    """All fields of a line, left to right, empty ones (trailing too) kept."""
    return F.split(line, re.escape(sep), -1)


def kept_field_count(line: Column, fields: Column, sep: str = SEPARATOR) -> Column:
    """Number of fields left after dropping trailing empty ones (0 for a blank line).

    For a delimiter made of one repeated character (such as ``::``) this is
    worked out from the run of that character at the end of the line: a run of
    r characters holds r // len(sep) delimiters, and the fields after them are
    empty exactly when r is a multiple of len(sep).  Other delimiters fall
    back to scanning the array from the end.
    """
    size = F.size(fields)
    if sep and len(set(sep)) == 1:
        width = len(sep)
        rest = F.rtrim(line, F.lit(sep[0]))
        run = F.length(line) - F.length(rest)
        return (
            F.when(run % width != 0, size)
            .when(rest == F.lit(""), F.lit(0))
            .otherwise(size - F.floor(run / width))
            .cast("int")
        )
    first_kept_from_end = F.array_position(
        F.reverse(F.transform(fields, lambda x: x != F.lit(""))), True
    )
    return F.when(first_kept_from_end == 0, F.lit(0)).otherwise(size - first_kept_from_end + 1).cast("int")


def parse_lines(dump: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """``line_id, line, fields, n_fields`` for every dump row, blank and broken ones included.

    The field array comes out of a one-element ``explode``: filters on fields
    cannot be pushed below a generator, so each line is split exactly once
    instead of once per predicate that reads a field.
    """
    fields = split_fields(F.col("line"), sep)
    keep = ["line_id", "line"] + ([READ_ORDER] if READ_ORDER in dump.columns else [])
    parsed = dump.select(*keep, F.explode(F.array(fields)).alias("fields"))
    return parsed.withColumn("n_fields", kept_field_count(F.col("line"), F.col("fields"), sep))


def field(name_or_pos: str | int) -> Column:
    """One positional field of the parsed ``fields`` array (null when absent)."""
    pos = POSITIONS[name_or_pos] if isinstance(name_or_pos, str) else name_or_pos
    return F.get(F.col("fields"), pos)


def well_formed(dump: DataFrame, sep: str = SEPARATOR, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Parsed lines with at least ``min_fields`` kept fields; the others are dropped silently."""
    return parse_lines(dump, sep).where(F.col("n_fields") >= min_fields)


def named(parsed: DataFrame, *names: str) -> DataFrame:
    """Project named positional fields out of a parsed dump (``line_id`` kept)."""
    return parsed.select("line_id", *[field(n).alias(n) for n in names])


REJECT_BLANK = "blank"
REJECT_SHORT = "short"
REJECT_KIND = "unknown_kind"
REJECT_STARS = "bad_stars"


def rejection_reason() -> Column:
    """First reason that applies to a parsed line, or null for an accepted one."""
    kind = field("type")
    return (
        F.when(F.col("line") == F.lit(""), F.lit(REJECT_BLANK))
        .when(F.col("n_fields") < MIN_FIELDS, F.lit(REJECT_SHORT))
        .when(~kind.isin(*KINDS), F.lit(REJECT_KIND))
        .when((kind == F.lit("review")) & ~reads_as_number(field("stars")), F.lit(REJECT_STARS))
    )


def classify(dump: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """``line_id, line, fields, n_fields, type, reason`` for every line (reason null when accepted)."""
    parsed = parse_lines(dump, sep)
    return parsed.select(
        "line_id",
        "line",
        "fields",
        "n_fields",
        F.when(F.col("n_fields") >= MIN_FIELDS - 1, field("type")).alias("type"),
        rejection_reason().alias("reason"),
    )


def typed_record_columns() -> dict[str, Column]:
    """Typed record columns of a classified line (meaningful for accepted lines).

    Ids are stripped of surrounding white space; ``NaN`` text stays text.
    ``stars`` is the rating as double for reviews and null for other kinds.
    """
    kind = F.col("type")
    stars_text = field("stars")
    stars = F.when(
        kind == F.lit("review"),
        F.when(stars_text == F.lit("NaN"), F.lit(float("nan")))
        .when(stars_text.rlike(DECIMAL_PATTERN), stars_text.cast("double")),
    )
    return {
        "type": kind,
        "business_id": strip_id(field("business_id")),
        "user_id": strip_id(field("user_id")),
        "full_address": field("full_address"),
        "categories": field("categories"),
        "text": field("text"),
        "stars": stars,
    }


def typed_records(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed records."""
    accepted = classified.where(F.col("reason").isNull())
    cols = typed_record_columns()
    return accepted.select("line_id", *[cols[c].alias(c) for c in cols])
