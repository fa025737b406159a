"""Groups reduced by a combine step that the user writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

Combine = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def reduce_groups(df: DataFrame, keys: Sequence[str], combine: Combine) -> DataFrame:
    """One row per group of ``keys`` (null is a group), with the columns of ``df``.

    ``combine(a, b)`` gets two frames of equal length whose rows belong together
    pair by pair, and returns one row for each pair. It must be associative and
    commutative. Every task first reduces what it holds, so only one row per task
    and group is shuffled; the same step then merges these. A task keeps no more
    than one Arrow batch and one row, however large a group is.
    """
    keys = list(keys)

    def halve(frame: pd.DataFrame) -> pd.DataFrame:
        group = frame.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        while (same := group[1:] == group[:-1]).any():
            starts = np.flatnonzero(np.r_[True, ~same])
            place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
            left = np.flatnonzero((place % 2 == 0) & np.r_[same, False])
            alone = np.setdiff1d(np.arange(len(group)), np.r_[left, left + 1])
            pairs = combine(frame.iloc[left].reset_index(drop=True), frame.iloc[left + 1].reset_index(drop=True))
            group = np.r_[group[left], group[alone]]
            order = np.argsort(group, kind="stable")
            frame, group = pd.concat([pairs[frame.columns], frame.iloc[alone]]).iloc[order], group[order]
        return frame

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if len(batch):
                reduced = halve(batch if held is None else pd.concat([held, batch]))
                held = reduced.iloc[-1:]
                yield reduced.iloc[:-1]
        if held is not None:
            yield held

    def reduced(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*keys).mapInPandas(step, df.schema)

    return reduced(reduced(df).repartition(*keys))
