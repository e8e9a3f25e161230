"""Sync run schedule and the timestamps derived from it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

INTERVAL_MINUTES = 15
INTERVALS_PER_HOUR = 60 // INTERVAL_MINUTES
INTERVALS_PER_DAY = 24 * INTERVALS_PER_HOUR

# Fallback checkpoint for a meter that has never been loaded.
DEFAULT_START = datetime(2023, 5, 18)

# Minute-precision timestamp as entered by operators, with a colon or dot as the time separator.
MINUTE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])[:.][0-5][0-9]"


def parse_minute(text: str) -> datetime:
    """Parse ``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd HH.mm``; raise ValueError for anything else."""
    trimmed = text.strip(" ")
    if not re.fullmatch(MINUTE_PATTERN, trimmed):
        raise ValueError(f"expected yyyy-MM-dd HH:mm, got {text!r}")
    return datetime.fromisoformat(trimmed.replace(".", ":"))


@dataclass(frozen=True)
class Schedule:
    """Timing of a sync run. The run time is passed in as ``clock`` to make runs reproducible."""

    clock: datetime
    default_start: datetime = DEFAULT_START
    step_minutes: int = INTERVAL_MINUTES
    lag_minutes: int = INTERVAL_MINUTES

    def __post_init__(self) -> None:
        if self.clock.tzinfo or self.default_start.tzinfo:
            raise ValueError("meter times are wall-clock times without a zone")
        if self.step_minutes < 1 or self.lag_minutes < 0:
            raise ValueError(
                "the step must be positive and the lag must not be negative"
            )

    @property
    def tick(self) -> datetime:
        """The run time, floored to a multiple of ``step_minutes``."""
        return self.clock - (self.clock - datetime.min) % timedelta(
            minutes=self.step_minutes
        )

    @property
    def cutoff(self) -> datetime:
        """The latest timestamp this run may load; the lag gives all channels time to arrive."""
        return self.tick - timedelta(minutes=self.lag_minutes)
