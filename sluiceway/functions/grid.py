"""Fixed-interval time grids, computed in integer microseconds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from sluiceway.functions.sql import ceil_div, floor_div, micros


@dataclass(frozen=True)
class TimeGrid:
    """A grid of timestamps spaced ``step`` apart, extending in both directions from ``origin`` (index 0)."""

    step: timedelta
    origin: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc)

    def __post_init__(self) -> None:
        if micros(self.step) <= 0:
            raise ValueError(f"a grid needs a positive step, not {self.step}")

    def floor(self, timestamp: str) -> str:
        """Return the index of the last grid point at or before ``timestamp``."""
        return floor_div(self._offset(timestamp), micros(self.step))

    def ceil(self, timestamp: str) -> str:
        """Return the index of the first grid point at or after ``timestamp``."""
        return ceil_div(self._offset(timestamp), micros(self.step))

    def instant(self, index: str) -> str:
        """Return the timestamp of the grid point at ``index``."""
        return f"timestamp_micros(({index}) * {micros(self.step)}L + {micros(self.origin)}L)"

    def start(self, timestamp: str) -> str:
        """Round ``timestamp`` down to a grid point."""
        return self.instant(self.floor(timestamp))

    def last_number(self, end: datetime) -> int:
        """Return the index of the last grid point at or before ``end``."""
        return (micros(end) - micros(self.origin)) // micros(self.step)

    def steps_to(self, end: datetime) -> int:
        """Return the number of steps from the origin to ``end``, rounded up."""
        return -((micros(self.origin) - micros(end)) // micros(self.step))

    def _offset(self, timestamp: str) -> str:
        return f"unix_micros({timestamp}) - ({micros(self.origin)}L)"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"
