"""Time-series operations on device or school events.

Each key's events are split into time buckets that are sorted independently, so a skewed key is
spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.sizes import partition_by_size
from schoolsignal.distributed.skew import is_known_unskewed
from schoolsignal.functions.columns import all_not_null
from schoolsignal.functions.dates import to_micros, micros_between
from schoolsignal.functions.numbers import integer_divide

# Bucket width for ``join_nearest``, in tolerances. Wide buckets mean few readings are replicated.
TOLERANCES_PER_SLICE = 8


def with_time_bucket(
    events: DataFrame, time: str, width: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Add a ``slice`` column with the index of each event's time bucket."""
    return events.withColumn("slice", _time_bucket(unix_micros(time), width))


def find_state_runs(
    events: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    state: str,
    tiebreak: Sequence[str] = (),
    weight: str | None = None,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive events with the same state, at most ``max_gap`` apart.

    Partial runs are first computed per time bucket. Only a bucket's first and last run can cross
    its boundaries, so the task that merges a key's runs receives at most two rows per bucket.

    Args:
        events: Output of ``with_time_bucket``.
        keys: Columns that identify a time series.
        time: Non-null event timestamp column.
        state: Non-null state column.
        tiebreak: Columns that order events with equal timestamps.
        weight: Event count column, for rows that represent several events.
        max_gap: Maximum gap between consecutive events in a run; unlimited by default.

    Returns:
        The keys and the state with ``first_at``, ``last_at``, ``events``, the ``previous_state``,
        the time ``next_at`` of the event after the run, and a ``position`` that sorts a key's runs.
    """
    bucket_window = Window.partitionBy(*keys, "slice").orderBy(time, *tiebreak)
    partial_runs = (
        events.withColumns(
            {
                "starts": _is_run_start(bucket_window, state, time, time, max_gap),
                "previous_state": lag(state).over(bucket_window),
                "next_at": lead(time).over(bucket_window),
            }
        )
        .withColumn("piece", count_if("starts").over(_cumulative_window(bucket_window)))
        .groupBy(*keys, "slice", "piece", state)
        .agg(*_run_aggregates(time, time, F.sum(weight) if weight else count("*")))
    )

    # Runs at bucket boundaries share a null ``lane``; interior runs stay partitioned by bucket.
    has_previous_run = col("piece") > 1
    merge_window = Window.partitionBy(*keys, "lane").orderBy("slice", "piece")
    start_index = F.max(when(col("starts"), col("piece")))
    position = struct(F.min("slice").alias("slice"), start_index.alias("piece"))
    starts_new_run = _is_run_start(merge_window, state, "first_at", "last_at", max_gap)
    merge_key = when(has_previous_run & all_not_null("next_at"), col("slice"))
    return (
        partition_by_size(partial_runs.withColumn("lane", merge_key), *keys, "lane")
        .withColumns(
            {
                "starts": has_previous_run | starts_new_run,
                "previous_state": coalesce(
                    "previous_state", lag(state).over(merge_window)
                ),
                "next_at": coalesce("next_at", lead("first_at").over(merge_window)),
            }
        )
        .withColumn("run", count_if("starts").over(_cumulative_window(merge_window)))
        .groupBy(*keys, "lane", "run", state)
        .agg(
            *_run_aggregates("first_at", "last_at", F.sum("events")),
            position.alias("position"),
        )
        .drop("lane", "run")
    )


def join_nearest(
    probes: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: str,
    reading_time: str,
    tolerance: timedelta,
    priority: Column,
    look_ahead: bool = False,
) -> DataFrame:
    """As-of join each probe to the nearest reading with the same key within ``tolerance``.

    Only readings at or before the probe match unless ``look_ahead`` is set. Ties are broken by the
    earlier timestamp, then by the highest ``priority``, which must not be null. Unmatched probes
    get nulls in the reading columns.

    To avoid join fan-out, both inputs are unioned into one timeline, where a window function fills
    each probe from the adjacent reading.
    """
    tolerance_micros = to_micros(tolerance)
    width = TOLERANCES_PER_SLICE * tolerance
    value_cols = [
        name for name in readings.columns if name not in (*keys, reading_time)
    ]
    ts = col("at")

    probe_events = (
        probes.filter(all_not_null(*keys, probe_time))
        .select(*keys, unix_micros(probe_time).alias("at"))
        .withColumns({"is_probe": lit(True), "slice": _time_bucket(ts, width)})
    )
    buckets = sequence(
        _time_bucket(ts - tolerance_micros if look_ahead else ts, width),
        _time_bucket(ts + tolerance_micros, width),
    )
    reading_events = (
        readings.filter(all_not_null(*keys, reading_time))
        .select(
            *keys,
            *value_cols,
            unix_micros(reading_time).alias("at"),
            priority.alias("priority"),
        )
        .withColumns({"is_probe": lit(False), "slice": explode(buckets)})
    )
    timeline = probe_events.unionByName(reading_events, allowMissingColumns=True)
    if not is_known_unskewed(timeline, [*keys, "at"]):
        # Bucketing cannot split rows with the same timestamp, so deduplicate to one per side.
        timeline = timeline.groupBy(*keys, "slice", "at", "is_probe").agg(
            F.max("priority").alias("priority"),
            *(max_by(name, "priority").alias(name) for name in value_cols),
        )
    matches = (
        _with_nearest_reading(timeline, keys, value_cols, look_ahead)
        .filter(col("is_probe") & (F.abs(col("nearest.at") - ts) <= tolerance_micros))
        .select(
            *keys,
            "slice",
            timestamp_micros(ts).alias(probe_time),
            timestamp_micros("nearest.at").alias(reading_time),
            *(f"nearest.{name}" for name in value_cols),
        )
        .distinct()
    )
    return join_lookup(probes, matches.drop("slice"), [*keys, probe_time])


def join_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Inner-join rows with the same key whose timestamps are at most ``tolerance`` apart.

    The time bucket is part of the join key, so only rows close in time are compared.
    """
    tolerance_micros = to_micros(tolerance)
    width = 2 * tolerance
    first_bucket = _time_bucket(unix_micros(right_time) - tolerance_micros, width)
    replicated_right = right.withColumn(
        "slice", explode(array(first_bucket, first_bucket + 1))
    )
    return (
        left.withColumn("slice", _time_bucket(unix_micros(left_time), width))
        .join(replicated_right, [*keys, "slice"])
        .filter(F.abs(micros_between(left_time, right_time)) <= tolerance_micros)
        .drop("slice")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    start: str,
    end: str,
    max_gap: timedelta,
    totals: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are within ``max_gap``, summing ``totals``.

    Intervals that start in the same bucket of width ``max_gap`` always merge, so they are
    pre-aggregated to one row per bucket. The per-key sort is then bounded by the time range rather
    than the input row count.
    """
    aggregates = [F.min(start).alias(start), F.max(end).alias(end)]
    aggregates += [F.sum(name).alias(name) for name in totals]
    window = Window.partitionBy(*keys).orderBy("slice")
    latest_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        with_time_bucket(intervals, start, max_gap)
        .groupBy(*keys, "slice")
        .agg(*aggregates)
        .withColumn("apart", micros_between(latest_end, start) > to_micros(max_gap))
        .withColumn("span", count_if("apart").over(_cumulative_window(window)))
        .groupBy(*keys, "span")
        .agg(*aggregates)
        .drop("span")
    )


def _is_run_start(
    window: WindowSpec, state: str, start: str, end: str, max_gap: timedelta | None
) -> Column:
    """Return true for a row that does not continue the previous row's run."""
    continues_run = lag(state).over(window).eqNullSafe(col(state))
    if max_gap is not None:
        continues_run &= micros_between(lag(end).over(window), start) <= to_micros(
            max_gap
        )
    return ~continues_run


def _run_aggregates(start: str, end: str, event_count: Column) -> list[Column]:
    """Build the aggregates that collapse consecutive events or partial runs into one row."""
    all_have_next = count("next_at") == count("*")
    return [
        F.min(start).alias("first_at"),
        F.max(end).alias("last_at"),
        event_count.alias("events"),
        F.max(when(col("starts"), col("previous_state"))).alias("previous_state"),
        when(all_have_next, F.max("next_at")).alias("next_at"),
    ]


def _with_nearest_reading(
    timeline: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    look_ahead: bool,
) -> DataFrame:
    """Add ``nearest``: the time and values of the bucket's closest reading, ignoring tolerance."""
    ts = col("at")
    reading = when(~col("is_probe"), struct(ts, *value_cols))

    def last_reading(time_order: Column) -> Column:
        # For equal timestamps, the highest-priority reading sorts last, just before the probes.
        window = Window.partitionBy(*keys, "slice").orderBy(
            time_order, "is_probe", "priority"
        )
        return last(reading, ignorenulls=True).over(_cumulative_window(window))

    if not look_ahead:
        return timeline.withColumn("nearest", last_reading(ts))
    neighbours = timeline.withColumns(
        {"before": last_reading(ts), "after": last_reading(ts.desc())}
    )
    after_is_nearer = isnull("before") | (col("after.at") - ts < ts - col("before.at"))
    nearest = when(after_is_nearer, col("after")).otherwise(col("before"))
    return neighbours.withColumn("nearest", nearest)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _time_bucket(epoch_micros: Column, width: timedelta) -> Column:
    """Return a timestamp's bucket index, rounding down even for timestamps before 1970."""
    width_micros = to_micros(width)
    return integer_divide(
        epoch_micros - pmod(epoch_micros, lit(width_micros)), width_micros
    )
