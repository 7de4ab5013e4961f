"""URL allowlist and blocklist matching with a sort-merge range join, using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix
form an interval in sort order. These intervals nest, so a sweep-line pass over the sorted keys only
needs a stack of open intervals. The first pass matches rule hosts to each URL, and the second
matches the rule paths for those hosts. Rules are not broadcast, so there can be as many as URLs.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    get,
    inline,
    last,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    translate,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.llm.batches import (
    bounded_sample,
    run_materialized_steps,
    pack_row,
    unpack_row,
)
from schoolsignal.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it gives an upper bound for all keys with a prefix.
MAX_BYTE = b"\xff"
# Range bound sampling: the number of keys per range, and the length each key is truncated to.
SAMPLE_PER_RANGE, SAMPLE_BYTES = 32, 200


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rules DataFrame from ``(verdict, host, path)`` tuples."""
    columns = ("verdict", "host", "path")
    rows = (
        struct(*(lit(v).alias(name) for v, name in zip(rule, columns)))
        for rule in rules
    )
    return spark.range(1).select(inline(array(*rows)))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path) and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. A rule matches its host and all subdomains when its path is a prefix of the URL's.
    The longest rule takes precedence, with ties broken by longer host, then block over allow.
    Unmatched URLs get the ``default`` verdict.

    Args:
        pages: Rows with a ``url`` column. Other columns and duplicate rows are preserved.
        rules: ``verdict``, ``host`` and ``path``. A null path matches any path. Rules without a
            host, or with a verdict other than ``allow`` or ``block``, are ignored.
    """
    url = coalesce(make_valid_utf8("url"), lit(""))
    parsed = pack_row(
        pages,
        _lowercase_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rule_matches = run_materialized_steps(
        pages.sparkSession, lambda: _match_rules(parsed, rules)
    )
    return unpack_row(
        join_lookup(parsed, rule_matches, ["host", "path"]),
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce("verdict", lit(default)),
    )


def find_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` array with the ``payload`` of each prefix of the probe key, shortest first.

    Keys are range-partitioned into balanced ranges that are swept in parallel. Each prefix is
    replicated to every range its interval overlaps, so ranges can be processed independently.

    Args:
        probes: Materialized rows with a binary ``key`` that has few duplicates.
        prefixes: Materialized rows with a unique binary ``key`` and a non-null ``payload``.
    """
    key = col("key")
    upper_bound = concat("key", lit(MAX_BYTE))
    bounds = _sample_range_bounds(probes.select(key).union(prefixes.select(key)))
    start_event = struct(key, lit(1).alias("step"))
    end_event = struct(upper_bound.alias("key"), lit(-1).alias("step"))
    range_ids = sequence(
        _find_range_index(key, bounds), _find_range_index(upper_bound, bounds)
    )
    events = prefixes.withColumn("range", explode(range_ids)).select(
        "range", "payload", inline(array(start_event, end_event))
    )

    window = Window.partitionBy("range").orderBy("key", desc("step"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = F.sum("step").over(window).cast("int").alias("depth")
    max_depth = events.select(depth).agg(F.max("depth")).first()[0] or 1
    # Each stack slot holds the payload most recently pushed at that depth.
    pushes = (
        when((col("step") == 1) & (col("depth") == level), col("payload"))
        for level in range(1, max_depth + 1)
    )
    stack_slots = array(*(last(push, ignorenulls=True).over(window) for push in pushes))
    return (
        probes.withColumns({"range": _find_range_index(key, bounds), "step": lit(0)})
        .unionByName(events, allowMissingColumns=True)
        .select("*", depth)
        .withColumn("stack", F.slice(stack_slots, 1, col("depth")))
        .filter(col("step") == 0)
        .select(*probes.columns, "stack")
    )


def _match_rules(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` per distinct matched ``host`` and ``path``."""
    rules = materialize(
        rules.select(_lowercase_ascii(col("host")).alias("host"), "path", "verdict")
        .fillna("", ["path"])
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .filter(col("host").rlike(r"\A[^/?#]+\z") & ~col("path").rlike("[?#]"))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    # The probe key suffix is not matched; it acts as a salt to reduce skew from hot hosts or paths.
    urls = parsed.select("host", "path").distinct()
    urls = materialize(
        urls.select(
            "*", _build_binary_key(_reverse_host_labels("host"), ".", col("path"))
        )
    )
    host_prefixes = rules.select(
        _build_binary_key(_reverse_host_labels("host"), "."),
        col("host").alias("payload"),
    ).distinct()
    host_matches = materialize(
        find_matching_prefixes(urls, host_prefixes)
        .select("host", "path", explode("stack").alias("above"))
        .select(
            "host",
            "path",
            _build_binary_key(col("above"), "?", col("path"), "#", col("host")),
        )
    )
    rule_name = concat("host", "path")
    precedence = struct(
        length(rule_name), length("host"), rule_name.alias("rule"), "verdict"
    )
    path_prefixes = rules.select(
        _build_binary_key(col("host"), "?", col("path")), precedence.alias("payload")
    )
    return (
        find_matching_prefixes(host_matches, path_prefixes)
        .filter(size("stack") > 0)
        .groupBy("host", "path")
        .agg(F.max(element_at("stack", -1)).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _sample_range_bounds(keys: DataFrame) -> list[bytes]:
    """Sample the lower bound of each range. This affects partition balance, not the results."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = bounded_sample(keys, SAMPLE_PER_RANGE * num_partitions, "key")
    truncated = sampled.select(substring("key", 1, SAMPLE_BYTES)).collect()
    sorted_keys = sorted(bytes(row[0]) for row in truncated)
    return sorted({b"", *sorted_keys[SAMPLE_PER_RANGE::SAMPLE_PER_RANGE]})


def _find_range_index(key: Column, bounds: list[bytes]) -> Column:
    """Return the index of the last bound at or below ``key``, using binary search."""
    bounds_array = array(*map(lit, bounds))
    strides = array(
        *(lit(1 << bit) for bit in reversed(range(len(bounds).bit_length())))
    )

    def advance(idx: Column, stride: Column) -> Column:
        return when(get(bounds_array, idx + stride) <= key, idx + stride).otherwise(idx)

    return aggregate(strides, lit(0), advance)


def _build_binary_key(*parts: Column | str) -> Column:
    return concat(*map(lit, parts)).cast("binary").alias("key")


def _reverse_host_labels(host_col: str) -> Column:
    return array_join(reverse(split(host_col, r"\.")), ".")


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
