"""Stacking differently shaped tables, and tagged text records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.text import as_text


def union_tagged(tagged: dict[str, DataFrame], source_column: str = "source") -> DataFrame:
    """UNION ALL of the inputs, each row labelled with its tag; missing columns are null."""
    out: DataFrame | None = None
    for tag, df in tagged.items():
        labelled = df.select(F.lit(tag).alias(source_column), *df.columns)
        out = labelled if out is None else out.unionByName(labelled, allowMissingColumns=True)
    if out is None:
        raise ValueError("nothing to stack")
    return out


def encode_tagged(df: DataFrame, tag: str, columns: list[str], alias: str = "encoded") -> DataFrame:
    """``tag`` followed by the tab-joined columns, null written as ``NaN``; nothing escaped."""
    return df.select(F.concat(F.lit(tag), F.concat_ws("\t", *[as_text(c) for c in columns])).alias(alias))


def split_tag(df: DataFrame, column: str = "encoded") -> DataFrame:
    """Separate the one-character tag from the payload."""
    return df.select(
        F.substring(F.col(column), 1, 1).alias("tag"),
        F.expr(f"substr({column}, 2)").alias("payload"),
    )
