"""Job figures gathered while a job runs, without an extra pass over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def counting_rows(df: DataFrame, name: str, figure: str = "rows") -> tuple[DataFrame, Observation]:
    """``df`` unchanged, plus an observation that holds its row count once an action has run.

    The count is collected by the same tasks that read the rows.  Attach it
    below any global sort: a sort samples its input first, which would count
    rows twice.
    """
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias(figure)), observation
