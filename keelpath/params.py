"""Parameters of the collision-detection job as frozen, validated dataclasses.

Every threshold the operators use lives here, so a run for another sea area, period or
tolerance is a matter of building different parameter objects.  The defaults describe the
standard study: a 50 nautical-mile circle in the western Baltic in December 2021.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Mean Earth radius in kilometres used by every great-circle distance.
EARTH_RADIUS_KM = 6371.0088
# Kilometres per nautical mile.
KM_PER_NM = 1.852
# Kilometres per degree used for the rectangular pre-filter around the study circle.
KM_PER_DEGREE_BOX = 111.32


def _utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> _dt.datetime:
    return _dt.datetime(year, month, day, hour, minute, second, tzinfo=_dt.timezone.utc)


@dataclass(frozen=True)
class Area:
    """A circular study area: centre in degrees and radius in kilometres."""

    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_km: float = 92.6  # 50 nautical miles

    def __post_init__(self) -> None:
        if not -90.0 <= self.center_lat <= 90.0:
            raise ValueError(f"center_lat out of range: {self.center_lat}")
        if not -180.0 <= self.center_lon <= 180.0:
            raise ValueError(f"center_lon out of range: {self.center_lon}")
        if self.radius_km <= 0:
            raise ValueError(f"radius_km must be positive: {self.radius_km}")


@dataclass(frozen=True)
class Period:
    """A study period as two instants, both inclusive; ``end`` None means open-ended.

    ``Period.days(first, last)`` builds the usual whole-day period from 00:00:00 of the
    first day to 23:59:59 of the last day, UTC.
    """

    start: _dt.datetime = _utc(2021, 12, 1)
    end: _dt.datetime | None = _utc(2021, 12, 31, 23, 59, 59)

    def __post_init__(self) -> None:
        for name in ("start", "end"):
            value = getattr(self, name)
            if value is not None and value.tzinfo is None:
                raise ValueError(f"{name} must be timezone-aware")
        if self.end is not None and self.end < self.start:
            raise ValueError("period ends before it starts")

    @staticmethod
    def days(first: _dt.date, last: _dt.date) -> "Period":
        return Period(
            start=_utc(first.year, first.month, first.day),
            end=_utc(last.year, last.month, last.day, 23, 59, 59),
        )


@dataclass(frozen=True)
class Cleaning:
    """Validity and de-noising rules applied before detection."""

    mobile_classes: tuple[str, ...] = ("Class A", "Class B")
    max_implied_kn: float = 60.0
    min_fixes: int = 10


@dataclass(frozen=True)
class Motion:
    """Which fixes count as moving, and which names mark service craft."""

    min_sog_kn: float = 1.0
    max_sog_kn: float = 45.0
    # Substrings of an upper-cased vessel name that mark pilot, rescue and tug craft.
    service_keywords: tuple[str, ...] = ("RESCUE", "KBV", "SVITZER", "PILOT", "SAR")


@dataclass(frozen=True)
class Proximity:
    """Tolerances of the encounter search and the size of its space-time buckets."""

    time_tol_s: float = 30.0
    dist_tol_m: float = 150.0
    bin_s: int = 60
    cell_deg: float = 0.01

    def __post_init__(self) -> None:
        if self.time_tol_s < 0 or self.dist_tol_m < 0:
            raise ValueError("tolerances must not be negative")
        if self.bin_s <= 0 or self.cell_deg <= 0:
            raise ValueError("bucket sizes must be positive")


@dataclass(frozen=True)
class Scoring:
    """Cut points and points of the danger score."""

    near_m: float = 20.0
    close_m: float = 50.0
    near_points: int = 50
    close_points: int = 30
    far_points: int = 10
    sharp_turn_deg: float = 30.0
    turn_deg: float = 15.0
    sharp_turn_points: int = 40
    turn_points: int = 20
    speed_change_kn: float = 2.0
    slowdown_points: int = 30
    speedup_points: int = 15
    sparse_gap_s: float = 120.0
    sparse_points: int = -30
    last_signal_points: int = 100


@dataclass(frozen=True)
class Report:
    """Size of the reported list and half-width of the trajectory slice."""

    top_n: int = 5
    half_window_s: int = 600


@dataclass(frozen=True)
class JobParams:
    """All parameters of one run of the batch job."""

    area: Area = field(default_factory=Area)
    period: Period = field(default_factory=Period)
    cleaning: Cleaning = field(default_factory=Cleaning)
    motion: Motion = field(default_factory=Motion)
    proximity: Proximity = field(default_factory=Proximity)
    scoring: Scoring = field(default_factory=Scoring)
    report: Report = field(default_factory=Report)
    # Length of the time slices a vessel's track is split into for per-vessel windows,
    # so that one busy vessel is spread over many tasks.
    track_chunk_s: int = 3600
