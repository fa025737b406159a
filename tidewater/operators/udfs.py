"""Surfaces for users' own logic.

Built-in expressions are always preferred; these forms are for logic that has
none. All of them move data as Arrow batches, never row by row through the
driver:

* ``scalar_function`` turns an element-wise Python function into a vectorised
  pandas UDF; each batch evaluates every distinct input value once.
* ``register_function`` / ``register_table_function`` make such functions callable from SQL.
* ``map_with_setup`` runs a per-task setup once, then maps Arrow batches.
* ``combine_groups`` runs user logic per group in two steps, a map-side partial
  step per Arrow batch and a final step over the partial summaries, so one huge
  group is never handed to a single call.
* ``walk_groups`` hands user logic one group at a time, all rows in order, in batches.
* ``UserAggregate`` is a user-defined aggregate written as accumulator columns
  and a finishing expression; it plans as a native partial aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tidewater.functions.numbers import exact_parts, parts_value


def scalar_function(fn: Callable[[Any], Any], return_type: DataType | str) -> Callable[..., Column]:
    """A vectorised pandas UDF applying ``fn`` to every non-null value."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        uniq = pd.unique(values.dropna())
        mapping = {v: fn(v) for v in uniq}
        # As objects: beside a null, pandas would turn whole numbers into doubles.
        return pd.Series([None if pd.isna(v) else mapping[v] for v in values], dtype=object)

    return apply


def register_function(spark: SparkSession, name: str, fn: Any) -> str:
    """Make a (pandas) UDF callable from SQL as ``name``."""
    spark.udf.register(name, fn)
    return name


def register_table_function(spark: SparkSession, name: str, fn: Any) -> str:
    """Make a Python UDTF callable from SQL as ``name`` (``LATERAL name(col)``)."""
    spark.udtf.register(name, fn)
    return name


def split_table_function(delimiter: str) -> Any:
    """A UDTF yielding ``(word, wlen)`` for each part of a string split at ``delimiter``.

    Parts follow Java split rules (inner empty parts kept, trailing ones dropped);
    ``wlen`` counts code points. The native equivalent is ``explode(java_split)``
    with ``length``, which should be preferred on large tables.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="word: string, wlen: int")
    class Split:
        def eval(self, s: str | None):
            if s is None:
                return
            parts = s.split(delimiter)
            while parts and parts[-1] == "" and s != "":
                parts.pop()
            for p in parts:
                yield p, len(p)

    return Split


def map_with_setup(df: DataFrame, setup: Callable[[], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                   schema: StructType | str) -> DataFrame:
    """Call ``setup()`` once per task, then ``fn(state, batch)`` for each pandas batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        for batch in batches:
            yield fn(state, batch)

    return df.mapInPandas(run, schema)


def combine_groups(df: DataFrame, keys: Sequence[str], partial: Callable[[pd.DataFrame], pd.DataFrame],
                   partial_schema: StructType | str, final: Callable[[pd.DataFrame], pd.DataFrame],
                   final_schema: StructType | str) -> DataFrame:
    """Per-group user logic in a map-side partial step and a final step.

    ``partial`` runs on every Arrow batch inside the scan tasks, before any
    shuffle; a batch may hold rows of many groups, and ``partial`` returns the
    group keys plus whatever summary the final step needs. Only those summaries
    are shuffled by key. ``final`` sees all summaries of one group and returns
    any number of output rows. A hot group is thus summarised by every task that
    holds a part of it, never gathered row by row into one call.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield partial(batch)

    parts = df.mapInPandas(run, partial_schema)
    return parts.groupBy(*keys).applyInPandas(final, final_schema)


def walk_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: StructType | str) -> DataFrame:
    """Call ``fn(key, batches)`` once per group, with all of the group's rows in ``order``.

    For logic in which every row depends on what came before it. The rows arrive
    as an iterator of Arrow-sized batches and results leave the same way, so
    no group is ever held in memory; a large one takes one task a long time, as
    such logic does anywhere. Where it can be split, ``combine_groups`` is faster.
    """
    def run(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(key, batches)

    # Grouping needs the rows partitioned and sorted by key; the longer sort meets that and gives the order within.
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.groupBy(*keys).applyInPandas(run, schema)


@dataclass(frozen=True)
class UserAggregate:
    """A user-defined aggregate: accumulator aggregates and a finishing expression.

    ``accumulators`` maps names to aggregate columns (``sum``, ``count``, ...),
    which Spark merges across tasks; ``finish`` builds the result from the
    accumulator columns.
    """

    accumulators: Mapping[str, Column]
    finish: Callable[[Mapping[str, Column]], Column]

    def apply(self, df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        acc = df.groupBy(*keys).agg(*[c.alias(f"_acc_{k}") for k, c in self.accumulators.items()])
        cols = {k: F.col(f"_acc_{k}") for k in self.accumulators}
        return acc.select(*keys, self.finish(cols).alias(name))


def mean_aggregate(value: str) -> UserAggregate:
    """Mean of non-null values from an exact (sum, count) accumulator; null, never NaN, when empty."""
    return UserAggregate(
        accumulators={**{k: F.sum(part) for k, part in exact_parts(value).items()}, "count": F.count(value)},
        finish=lambda a: F.try_divide(parts_value(a), a["count"].cast("double")),
    )
