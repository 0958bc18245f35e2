"""Configuration for the three anomaly rules."""

from dataclasses import dataclass

SEMANTICS = ("documented", "literal")


@dataclass(frozen=True)
class Rules:
    """Rule thresholds. An award scores one point per triggered rule and is flagged at ``flag_score`` or above.

    * Spike: its amount is above ``spike_factor`` times the agency's mean over the last ``window_days``.
    * Concentration: its vendor won awards from at least ``min_agencies`` agencies in the same calendar week.
    * Inflation: its amount is above ``inflation_factor`` times the vendor's mean.

    ``semantics="literal"`` reproduces the results of legacy scoring jobs, which compare against the agency's
    all-time mean and repeat each award once per week number in which its vendor won any award.
    """

    spike_factor: float = 3
    window_days: int = 90
    min_agencies: int = 3
    inflation_factor: float = 1.5
    flag_score: int = 2
    semantics: str = "documented"

    def __post_init__(self) -> None:
        if self.spike_factor <= 0 or self.inflation_factor <= 0:
            raise ValueError("spike_factor and inflation_factor must be positive")
        if self.window_days < 0:
            raise ValueError("window_days must not be negative")
        if self.min_agencies < 1:
            raise ValueError("min_agencies must be at least 1")
        if self.flag_score not in (1, 2, 3):
            raise ValueError("flag_score must be 1, 2 or 3")
        if self.semantics not in SEMANTICS:
            raise ValueError(f"semantics must be one of {SEMANTICS}")


DEFAULT_RULES = Rules()
