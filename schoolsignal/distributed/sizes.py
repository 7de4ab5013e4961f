"""DataFrame size estimation for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, octet_length

# Maximum measured size of a broadcast lookup table, in uncompressed bytes.
BROADCAST_LIMIT_SETTING = "spark.schoolsignal.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
# Memory overhead per value beyond its string length: its slot in the row, plus padding.
OVERHEAD_PER_VALUE = 16
# Below this much input per core, a scan is likely to have fewer row groups than there are cores.
BYTES_PER_CORE = 8 * 2**20
# Target on-disk input per sort or aggregation task. The in-memory size is many times larger.
BYTES_PER_TASK = 8 * 2**20
# Above this partition count, driver overhead outweighs the benefit to tasks, which can spill.
MAX_PARTITIONS = 2**15
# The size Spark reports for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all sources of ``df``; very large if any size is unknown.

    Uses the plan statistics shown by ``explain("cost")``, so no job is triggered.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(int(str(size)) for size in sizes)


def measure_uncompressed_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of ``df``. This triggers a Spark job."""
    row_text = concat_ws("", *(df[name].cast("string") for name in df.columns))
    row_bytes = octet_length(row_text) + OVERHEAD_PER_VALUE * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, *, measure: bool = False) -> bool:
    """Return whether ``df`` is small enough to broadcast; false if broadcasts are disabled.

    ``df`` fits if its total source size is within ``spark.sql.autoBroadcastJoinThreshold``. Spark
    estimates a join's size as the product of its inputs, so by default it would shuffle the fact
    table before finding that a lookup built from three small tables is small. With ``measure``, a
    ``df`` with larger sources still fits if its rows are within ``BROADCAST_LIMIT_SETTING``.
    """
    spark = df.sparkSession
    threshold = broadcast_threshold(spark)
    if threshold < 0:
        return False
    if estimate_source_bytes(df) <= threshold:
        return True
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    return measure and measure_uncompressed_bytes(df) <= limit


def is_small(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are too small to keep all cores busy."""
    return (
        estimate_source_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * BYTES_PER_CORE
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small batch input across all cores before expensive per-row work.

    Large inputs already have enough parallelism.
    """
    if df.isStreaming or not is_small(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def partition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with source size to keep tasks small.

    By default, Spark coalesces partitions by compressed size and never exceeds the session's
    shuffle partition count. That default is still used for inputs of small or unknown size.
    """
    source_bytes = estimate_source_bytes(df)
    num_partitions = min(source_bytes // BYTES_PER_TASK + 1, MAX_PARTITIONS)
    if (
        source_bytes >= UNKNOWN_BYTES
        or num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)
