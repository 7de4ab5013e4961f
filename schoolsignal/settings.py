"""Per-run pipeline parameters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

DAILY_TARGET = 4
LOOKBACK_DAYS = 90


@dataclass(frozen=True)
class Settings:
    """Run parameters. No job reads the system clock, so the same settings give the same results.

    Attributes:
        run_date: Logical date of the run; 00:00 UTC on this date is treated as "now".
        first_snapshot: The first Monday of every weekly history.
        daily_target: Expected number of tests per school and school day.
        lookback_days: Lookback window of the hourly uptime table, in days before ``run_date``.
        ping_start: First date on which ping data is complete enough to compute daily uptime.
        first_test_corrections: Manually verified timestamps of the first app test, keyed by school id.
    """

    run_date: date = date(2025, 11, 3)
    first_snapshot: date = date(2024, 1, 1)
    daily_target: int = DAILY_TARGET
    lookback_days: int = LOOKBACK_DAYS
    ping_start: date = date(2025, 5, 1)
    first_test_corrections: Mapping[str, datetime] = field(default_factory=dict)


DEFAULT_SETTINGS = Settings()
