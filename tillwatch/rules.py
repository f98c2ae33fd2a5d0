"""Verdict statuses and fraud rule thresholds."""

from dataclasses import dataclass

GENUINE = "GENUINE"
FRAUD = "FRAUD"
UNSCORED = "UNSCORED"

# Tolerance for floating-point error: a value must exceed a computed limit by more than this to breach it.
NOISE_MARGIN = 1e-6


@dataclass(frozen=True)
class Rules:
    """Thresholds for the three fraud rules. A value equal to a threshold passes.

    Attributes:
        min_score: credit scores below this are declined.
        max_kmps: travel faster than this, in kilometres per second, is declined (0.25 is 900 km/h).
        history_size: number of a card's latest genuine amounts used to compute its upper control limit (UCL).
        sigmas: the UCL is the mean of those amounts plus this many population standard deviations.
        ucl_factor: amounts are compared with this multiple of the UCL.
        ucl_margin: an amount must exceed that limit by more than this to be declined.
    """

    min_score: int = 200
    max_kmps: float = 0.25
    history_size: int = 10
    sigmas: float = 3.0
    ucl_factor: float = 1.0
    ucl_margin: float = 0.0

    def __post_init__(self) -> None:
        if self.history_size < 1:
            raise ValueError(
                f"history_size must be at least 1, got {self.history_size}"
            )
        if not 0 < self.max_kmps < float("inf"):
            raise ValueError(
                f"max_kmps must be a positive finite speed, got {self.max_kmps}"
            )


STANDARD_RULES = Rules()
COMPUTED_LIMIT_RULES = Rules(ucl_margin=NOISE_MARGIN)
