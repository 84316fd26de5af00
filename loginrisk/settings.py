"""Scoring configuration: rule weights, thresholds and risk tier boundaries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field


@dataclass(frozen=True)
class Points:
    """The points each rule adds to a login's score when it fires."""

    failed_login: int = 10
    new_device: int = 20
    unusual_location: int = 25
    after_hours: int = 10
    many_failures: int = 30
    sensitive_app_risky_context: int = 15
    dormant_reactivation: int = 35
    impossible_travel: int = 40

    def __post_init__(self) -> None:
        for rule, points in asdict(self).items():
            if not isinstance(points, int) or points < 0:
                raise ValueError(
                    f"points for {rule} must be a whole number of at least 0, not {points!r}"
                )


@dataclass(frozen=True)
class ScoringSettings:
    """Configurable scoring parameters.

    Working hours run from ``first_working_hour`` (inclusive) to ``first_late_hour`` (exclusive). Travel is
    impossible when the distance exceeds ``travel_km`` and the speed exceeds ``travel_kmh``. With
    ``exempt_first_login``, a user's first login scores no novelty points, since there is no history to compare with.
    """

    points: Points = field(default_factory=Points)
    first_working_hour: int = 6
    first_late_hour: int = 22
    many_failures: int = 5
    dormant_days: float = 60
    travel_km: float = 300
    travel_kmh: float = 900
    medium_from: int = 25
    high_from: int = 50
    critical_from: int = 80
    exempt_first_login: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.first_working_hour <= self.first_late_hour <= 24:
            raise ValueError(
                "working hours must satisfy 0 <= first_working_hour <= first_late_hour <= 24"
            )
        if not self.medium_from <= self.high_from <= self.critical_from:
            raise ValueError(
                "tier limits must satisfy medium_from <= high_from <= critical_from"
            )

    @classmethod
    def from_dict(cls, values: Mapping) -> ScoringSettings:
        """Build settings from parsed JSON, using defaults for missing keys."""
        return cls(**{**values, "points": Points(**values.get("points", {}))})

    def to_dict(self) -> dict:
        return asdict(self)


DEFAULT_SETTINGS = ScoringSettings()
