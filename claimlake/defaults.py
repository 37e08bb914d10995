"""Default parameter values. Jobs that use them also accept overrides as arguments."""

from datetime import UTC, date, datetime
from decimal import Decimal

REPORTING_DATE = date(2026, 1, 1)
HIGH_COST_PERCENTILE = Decimal("0.9")
SEED = 42


def now() -> datetime:
    """Return the current UTC time. Call once per run so all its tables share one timestamp."""
    return datetime.now(UTC)
