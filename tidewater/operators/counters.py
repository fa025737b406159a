"""Job-wide counters gathered while rows pass through unchanged.

``with_counters`` attaches named aggregate expressions to a DataFrame with an
``Observation``: they are computed by the tasks as part of whatever action
consumes the rows (each task folds its own rows, the driver merges one small
row per task), and are read after that action ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.functions.numbers import exact_sum


def with_counters(df: DataFrame, name: str = "counters", **counters: Column) -> tuple[DataFrame, Observation]:
    """``df`` unchanged plus an observation of ``counters`` (name -> aggregate expression)."""
    obs = Observation(name)
    return df.observe(obs, *[expr.alias(k) for k, expr in counters.items()]), obs


def reading_counters() -> dict[str, Column]:
    """Rows seen, total of non-null temperatures, and rows with a null temperature."""
    return {
        "rows": F.count(F.lit(1)),
        "temp_sum": exact_sum("temperature"),
        "null_temps": F.count(F.when(F.col("temperature").isNull(), 1)),
    }
