"""Business rule configuration shared by all jobs."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta

# exp(-x) underflows to zero slightly above this value, which would give a journey zero total weight.
_MAX_DECAY_EXPONENT = 700


@dataclass(frozen=True)
class Settings:
    """Run configuration. Results are deterministic for the same settings and input feeds.

    Attributes:
        as_of: The report date, which is also the last day of the retention window.
        retention_days: Rows timestamped before midnight this many days before `as_of` are not loaded.
        session_gap_minutes: Inactivity longer than this starts a new session.
        conversion_grace_minutes: Grace period after a session ends during which a conversion is still assigned to it.
        lookback_days: Attribution window; sessions starting within this many days before a conversion receive credit.
        decay_rate: Exponential decay rate per day in the time-decay model.
        position_weights: Attribution weights for the first touch, all middle touches combined and the last touch.
        high_engagement: Event count (inclusive) and duration in seconds (exclusive) thresholds for "high" engagement.
        medium_engagement: The corresponding thresholds for "medium" engagement.
        roi_cuts: ROI percentage thresholds above which a campaign is "excellent", "good" and "profitable".
        drop_null_visitors: Exclude events with no visitor ID from sessions instead of grouping them together.
    """

    as_of: date = field(default_factory=date.today)
    retention_days: int = 90
    session_gap_minutes: int = 30
    conversion_grace_minutes: int = 5
    lookback_days: int = 90
    decay_rate: float = 0.1
    position_weights: tuple[float, float, float] = (0.4, 0.2, 0.4)
    high_engagement: tuple[int, float] = (10, 300)
    medium_engagement: tuple[int, float] = (5, 120)
    roi_cuts: tuple[float, float, float] = (200, 100, 0)
    drop_null_visitors: bool = False

    def __post_init__(self) -> None:
        if self.retention_days < 0 or self.lookback_days < 0:
            raise ValueError("retention_days and lookback_days must not be negative")
        if self.session_gap_minutes <= 0:
            raise ValueError("session_gap_minutes must be positive")
        if not 0 <= self.conversion_grace_minutes <= self.session_gap_minutes:
            raise ValueError(
                "conversion_grace_minutes must lie from 0 to session_gap_minutes, "
                "or one conversion could fall into two sessions"
            )
        if not 0 <= self.decay_rate * self.lookback_days <= _MAX_DECAY_EXPONENT:
            raise ValueError(
                f"decay_rate * lookback_days must lie from 0 to {_MAX_DECAY_EXPONENT}"
            )
        if not math.isclose(sum(self.position_weights), 1):
            raise ValueError("position_weights must add up to 1")
        if list(self.roi_cuts) != sorted(self.roi_cuts, reverse=True):
            raise ValueError("roi_cuts must be in descending order")

    @property
    def cutoff(self) -> date:
        """The first day of the retention window."""
        return self.as_of - timedelta(days=self.retention_days)

    @property
    def next_day(self) -> date:
        """The day after `as_of`, which is the exclusive end of the reporting period."""
        return self.as_of + timedelta(days=1)

    @property
    def session_gap(self) -> timedelta:
        return timedelta(minutes=self.session_gap_minutes)

    @property
    def conversion_grace(self) -> timedelta:
        return timedelta(minutes=self.conversion_grace_minutes)

    @property
    def lookback(self) -> timedelta:
        return timedelta(days=self.lookback_days)

    @property
    def session_rules(self) -> tuple:
        """All settings that the session table depends on."""
        engagement_thresholds = (self.high_engagement, self.medium_engagement)
        return (
            self.cutoff,
            self.session_gap,
            engagement_thresholds,
            self.drop_null_visitors,
        )

    @property
    def journey_rules(self) -> tuple:
        """All settings that the journey table depends on."""
        return self.session_rules, self.lookback, self.decay_rate, self.position_weights

    @property
    def report_rules(self) -> tuple:
        """All settings that the campaign report depends on."""
        return self.journey_rules, self.roi_cuts

    def days_earlier(self, days: int) -> Settings:
        """Return a copy with `as_of` moved back by the given number of days."""
        return replace(self, as_of=self.as_of - timedelta(days=days))

    def to_json(self) -> dict:
        """Serialize the settings to a JSON-compatible dict."""
        return json.loads(json.dumps(asdict(self), default=date.isoformat))

    @classmethod
    def from_json(cls, values: dict) -> Settings:
        """Deserialize the output of `to_json`, using defaults for missing keys."""
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
        if "as_of" in kwargs:
            kwargs["as_of"] = date.fromisoformat(kwargs["as_of"])
        return cls(**kwargs)


# Used by plans when neither the caller nor a warehouse provides settings. The date is fixed for reproducibility.
DEFAULT_SETTINGS = Settings(as_of=date(2024, 5, 26))
