"""Shift event time for stateful operators so that the initial watermark drops no events as late."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadpulse.functions.times import DAY, add_seconds
from roadpulse.streaming.runner import EndOfInput

_EPOCH_SHIFT_SECONDS = 2000 * 366 * DAY


@dataclass(frozen=True)
class ShiftedEventClock:
    """Shifts event time forward about 2,000 years, because Spark's watermark starts at 1970 and drops earlier events.

    The shift is a multiple of ``grid_seconds``, which preserves window boundaries aligned to that interval.
    """

    lateness_seconds: int
    grid_seconds: int = 1
    end: EndOfInput | None = None

    @property
    def _shift(self) -> int:
        return -(-_EPOCH_SHIFT_SECONDS // self.grid_seconds) * self.grid_seconds

    def watermarked(self, pings: DataFrame) -> DataFrame:
        """Shift ``event_time`` forward and apply the watermark."""
        shifted_df = pings.withColumn(
            "event_time", add_seconds("event_time", self._shift)
        )
        if self.end:
            return self.end.watermark(shifted_df, "event_time", self.lateness_seconds)
        return shifted_df.withWatermark(
            "event_time", f"{self.lateness_seconds} seconds"
        )

    def restored(self, df: DataFrame, *timestamp_cols: str) -> DataFrame:
        """Shift the given timestamp columns back to the original event time."""
        return df.withColumns(
            {name: add_seconds(name, -self._shift) for name in timestamp_cols}
        )
