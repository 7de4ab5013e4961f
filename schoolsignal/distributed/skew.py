"""Sample-based data skew detection.

Sampling only affects the choice of execution plan. All rows are processed either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count

from schoolsignal.distributed.sizes import is_small
from schoolsignal.functions.columns import ColumnOrName

SAMPLE_FRACTION = 0.001
# Groups with more rows than this are considered too large for a single task.
HOT_GROUP_ROWS = 100_000


def find_skewed_groups(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return the keys of skewed groups, with the estimated number of ``tasks`` each needs."""
    num_tasks = ceil(count("*") / (SAMPLE_FRACTION * HOT_GROUP_ROWS))
    sampled_groups = (
        df.sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).agg(num_tasks.alias("tasks"))
    )
    return sampled_groups.filter(col("tasks") > 1)


def is_known_unskewed(df: DataFrame, keys: Sequence[ColumnOrName]) -> bool:
    """Return whether sampling finds no skewed group. ``df`` should come directly from storage.

    Without skew, all per-group steps can share one shuffle by ``keys``. Otherwise each step needs
    its own, so that a skewed group is reduced before it reaches a single task. Small inputs are not
    worth the sampling job, so they return false and use the skew-safe plan.
    """
    return not is_small(df) and find_skewed_groups(df, keys).isEmpty()
