"""Configuration for deriving road status from pings."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StatusRules:
    """Parameters for map matching, windowing and status classification. Speeds are in km/h."""

    radius_km: float = 1.0
    window_seconds: int = 60
    slide_seconds: int = 30
    clear_above: float = 45.0
    slow_above: float = 20.0
    lateness_seconds: int = 120

    def __post_init__(self) -> None:
        if not self.radius_km > 0:
            raise ValueError("the matching radius must be positive")
        if not 0 < self.slide_seconds <= self.window_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        if not self.slow_above <= self.clear_above:
            raise ValueError(
                "the limit for 'slow' must not exceed the limit for 'clear'"
            )
        if self.lateness_seconds < 0:
            raise ValueError("the lateness allowance must not be negative")


DEFAULT_RULES = StatusRules()
