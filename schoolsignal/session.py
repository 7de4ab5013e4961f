"""Spark session setup."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Required for correct results, so these are always set.
REQUIRED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Payloads with duplicate keys are still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only. Values already set on the session take precedence.
DEFAULT_CONFIG = {
    # Duplicate rows compress well, so shuffle sizes understate skew in partitions full of them.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all lookup partitions fit this limit, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Writing many small date partitions has per-file overhead, so keep these writes parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # The JVM does not JIT-compile larger methods, which the widest projections would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike legacy INT96, this encoding has min/max statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These can only be set before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide hot keys from
    # AQE skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # The tables share many plan fragments, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's configuration to an existing session and return it."""
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    defaults = {
        **DEFAULT_CONFIG,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    for key, value in REQUIRED_CONFIG.items():
        spark.conf.set(key, value)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("schoolsignal").config(
        map=STARTUP_CONFIG | dict(conf or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
