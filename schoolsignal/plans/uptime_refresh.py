"""Incremental and partition-level refreshes of the uptime tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from schoolsignal.functions.dates import midnight
from schoolsignal.operators.uptime import (
    HOUR_KEY,
    HOURLY_TOTAL_COLUMNS,
    filter_pings_since,
    build_hourly_report,
    aggregate_hourly_totals,
    ping_daily_uptime,
    sum_hourly_totals,
    with_local_hour,
)
from schoolsignal.settings import LOOKBACK_DAYS
from schoolsignal.sources.scratch import materialize, scratch_scope
from schoolsignal.sources.tables import Table, get_partition_values

PARTIAL_AGGREGATE_KEY = ("check_date", "unmarked_id")


def get_hourly_table(spark: SparkSession, path: str) -> Table:
    """Return the table maintained by ``refresh_hourly_incrementally``."""
    return Table(spark, path, "local_date")


def get_daily_table(spark: SparkSession, path: str) -> Table:
    """Return the table maintained by ``store_daily_uptime`` and ``rebuild_country``."""
    return Table(spark, path, "country")


def refresh_hourly_incrementally(
    table: Table,
    pings: DataFrame,
    school_lookup: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Refresh ``ping_hourly`` up to ``run_date`` from either new ``pings`` or the full history.

    The commit metadata holds a watermark: pings received at or before it are already processed and
    are skipped if redelivered. Only the first run, or a longer lookback, needs the full history.

    Each hourly row also stores ``parts``, its partial aggregates by UTC day, so that the lookback
    cutoff can fall within an hour. A ping not covered by the watermark, because its ``created_at``
    is null or on or after the run date, gets its own partial aggregate keyed by its id. This
    prevents double counting on reruns. Existing hourly rows keep their original school match.
    """
    since = run_date - timedelta(lookback_days)
    metadata = table.notes()
    # Expired hours have been dropped, so an earlier lookback cutoff requires a full rebuild.
    can_resume = (
        "checked_since" in metadata and metadata["checked_since"] <= since.isoformat()
    )
    previous_watermark = metadata["received_until"] if can_resume else None
    unprocessed = pings.filter(_is_after_watermark(previous_watermark))
    watermark = _compute_watermark(unprocessed, run_date) or previous_watermark
    new_metadata = {"checked_since": since.isoformat(), "received_until": watermark}
    dedup_id = when(_is_after_watermark(watermark), col("id"))

    with scratch_scope(table.spark):
        new_pings = with_local_hour(
            filter_pings_since(unprocessed, since), school_lookup
        ).withColumns({"check_date": to_date("checked_at"), "unmarked_id": dedup_id})
        if not can_resume:
            partials = aggregate_hourly_totals(new_pings, *PARTIAL_AGGREGATE_KEY)
            table.replace(
                _merge_partial_aggregates(partials, school_lookup), new_metadata
            )
            return

        new_pings = materialize(
            new_pings.select(
                *HOUR_KEY, *PARTIAL_AGGREGATE_KEY, "id", "is_connected", "latency"
            )
        )
        # Only these partitions can span the cutoff. Earlier ones are dropped without being read.
        day_before_cutoff = (since - timedelta(1)).isoformat()
        affected = {day_before_cutoff, since.isoformat(), None}
        affected.update(get_partition_values(new_pings, to_date("local_date_hour")))
        expired = {day for day in table.partitions() if day and day < day_before_cutoff}
        retained = table.read(affected).select(*HOUR_KEY, inline("parts"))
        retained = retained.filter(col("check_date") >= since)
        seen_ids = retained.select(col("unmarked_id").alias("id")).dropna()
        partials = retained.unionByName(
            aggregate_hourly_totals(
                new_pings.join(seen_ids, "id", "left_anti"), *PARTIAL_AGGREGATE_KEY
            )
        )
        table.replace_partitions(
            affected | expired,
            _merge_partial_aggregates(partials, school_lookup),
            new_metadata,
        )


def store_daily_uptime(
    table: Table,
    pings: DataFrame,
    registry_zones: DataFrame,
    ping_start: date,
    run_number: int,
) -> None:
    """Write ``ping_daily_uptime`` for all countries, tagging each row with ``run_number``."""
    with scratch_scope(table.spark):
        table.replace(
            _compute_uptime_for_run(pings, registry_zones, ping_start, run_number)
        )


def rebuild_country(
    table: Table,
    country: str,
    pings: DataFrame,
    registry_zones: DataFrame,
    ping_start: date,
    run_number: int,
) -> None:
    """Overwrite one country's partition of the daily table without rewriting other partitions."""
    schools = registry_zones.filter(col("country") == country)
    with scratch_scope(table.spark):
        table.replace_partitions(
            [country], _compute_uptime_for_run(pings, schools, ping_start, run_number)
        )


def _compute_uptime_for_run(
    pings: DataFrame, schools: DataFrame, ping_start: date, run_number: int
) -> DataFrame:
    return ping_daily_uptime(pings, schools, ping_start).withColumn(
        "run_number", lit(run_number)
    )


def _is_after_watermark(watermark: str | None) -> Column:
    """Match pings whose ``created_at`` is null or after ``watermark``, or all if it is unset."""
    if watermark is None:
        return lit(True)
    return isnull("created_at") | (col("created_at") > lit(watermark).cast("timestamp"))


def _compute_watermark(pings: DataFrame, run_date: date) -> str | None:
    """Return the latest ``created_at`` before the run date.

    Deriving the watermark from the data keeps it from advancing past a lagging feed.
    """
    received = pings.filter(col("created_at") < midnight(run_date))
    return received.agg(F.max("created_at").cast("string")).first()[0]


def _merge_partial_aggregates(
    partials: DataFrame, school_lookup: DataFrame
) -> DataFrame:
    """Sum partial aggregates by hour, keeping one ``parts`` entry per ``PARTIAL_AGGREGATE_KEY``."""
    partials_array = collect_list(struct(*PARTIAL_AGGREGATE_KEY, *HOURLY_TOTAL_COLUMNS))
    merged = partials.groupBy(*HOUR_KEY, *PARTIAL_AGGREGATE_KEY).agg(
        *sum_hourly_totals()
    )
    hourly_totals = merged.groupBy(*HOUR_KEY).agg(
        *sum_hourly_totals(), partials_array.alias("parts")
    )
    return build_hourly_report(hourly_totals, school_lookup, "parts")
