"""Domain constants for guidance revisions, and the event study configuration."""

import json
from dataclasses import asdict, dataclass
from decimal import Decimal

# The allowed categories, in display order.
SOURCE_TYPES = ("earnings_call", "press_release", "8-K", "investor_day", "other")
METRIC_TYPES = ("revenue", "eps", "operating_margin")
REVISION_TYPES = ("raised", "lowered", "reaffirmed", "initiated", "withdrawn")

# Revision types classified as positive.
POSITIVE_REVISIONS = ("raised", "initiated")

# Market cap tiers in ascending order, and the thresholds between them in dollars.
CAP_TIERS = (
    "Small-cap (<$2B)",
    "Mid-cap ($2-10B)",
    "Large-cap ($10-200B)",
    "Mega-cap (>$200B)",
)
CAP_LIMITS = (2_000_000_000, 10_000_000_000, 200_000_000_000)

# Default report filters.
DEFAULT_WINDOW = 1
DEFAULT_METRIC = "revenue"


@dataclass(frozen=True)
class StudyRules:
    """The parameters of an event study.

    Attributes:
        windows: Holding periods, in trading days after the announcement's first trading day.
        buffer_days: A stock's window of ``w`` trading days must end within ``w + buffer_days``
            calendar days of the announcement, so that a price move across a long trading halt
            is not mistaken for a reaction.
        index_name: The benchmark index whose return is subtracted from the stock's return.
        price_column: The price column used for stock returns, ``close`` or ``adj_close``.
        reaffirm_band: The maximum fractional change for a metric to count as reaffirmed.
    """

    windows: tuple[int, ...] = (0, 1, 3, 5, 20)
    buffer_days: int = 14
    index_name: str = "SPY"
    price_column: str = "close"
    reaffirm_band: Decimal = Decimal("0.005")

    def __post_init__(self) -> None:
        if (
            not self.windows
            or min(self.windows) < 0
            or len(set(self.windows)) < len(self.windows)
        ):
            raise ValueError(
                f"windows must be distinct and not negative, got {self.windows}"
            )

    @property
    def reach_days(self) -> int:
        """The maximum stock price lookahead from an announcement, in calendar days."""
        return max(self.windows) + self.buffer_days

    def to_json(self) -> str:
        """Serialize the rules to JSON for storage alongside the results."""
        return json.dumps(asdict(self), default=str)

    @classmethod
    def from_json(cls, text: str) -> "StudyRules":
        """Deserialize rules written by :meth:`to_json`."""
        params = json.loads(text)
        params.update(
            windows=tuple(params["windows"]),
            reaffirm_band=Decimal(params["reaffirm_band"]),
        )
        return cls(**params)


DEFAULT_RULES = StudyRules()
