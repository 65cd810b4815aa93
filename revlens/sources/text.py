"""Delimited text sinks and sources.

Text outputs are unquoted and headerless: each row becomes one line with its
columns joined by a tab.  ``DataFrameWriter.text`` is used instead of the CSV
writer because the CSV writer quotes and trims values.  Writers use the
``errorifexists`` mode, so a job refuses to write into an existing folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "NaN"


def as_text(column: str | Column) -> Column:
    """A column rendered as text, with null written as ``NaN``."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def tab_joined(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One ``value`` column holding the tab-joined text of ``columns``."""
    cols = columns or df.columns
    return df.select(F.concat_ws("\t", *[as_text(c) for c in cols]).alias("value"))


def write_tsv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write rows as tab-separated text lines; fails if ``path`` exists."""
    tab_joined(df, columns).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one bare value per line; fails if ``path`` exists."""
    df.select(as_text(column).alias("value")).write.mode("errorifexists").text(path)


def read_tsv(
    spark: SparkSession, path: str, schema: T.StructType, free_column: int = 0
) -> DataFrame:
    """Read tab-separated lines into typed columns.

    Values are not quoted, so at most one column may itself hold tabs: the
    ``free_column`` (by default the first) takes whatever the other,
    tab-free columns leave.  A line ends at a line feed only.  Lines of
    another number of columns and malformed numbers fail the read.
    """
    groups = ["(.*)" if i == free_column else "([^\\t]*)" for i in range(len(schema.fields))]
    pattern = "(?s)^" + "\\t".join(groups) + "$"
    lines = spark.read.option("lineSep", "\n").text(path)
    wrong = F.raise_error(F.concat(F.lit("not a line of this table: "), F.substring("value", 1, 80))).cast("string")
    return lines.select(
        *[
            F.when(F.col("value").rlike(pattern), F.regexp_extract(F.col("value"), pattern, i + 1)).otherwise(wrong).cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema.fields)
        ]
    )
