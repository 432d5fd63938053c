"""Tiered scoring: cumulative units increase the score multiplier and reduce the wait interval."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points for clearing one to four rows with one piece.
ROW_POINTS = {1: 100, 2: 300, 3: 500, 4: 800}


def non_negative(amount: Column) -> Column:
    """Cast an amount to ``bigint``, replacing null and negative values with zero."""
    return F.greatest(amount.cast("long"), F.lit(0))


@dataclass(frozen=True)
class IntervalSchedule:
    """An interval that decreases from ``start_ms`` by ``step_ms`` per tier to ``floor_ms``."""

    start_ms: int = 800
    step_ms: int = 70
    floor_ms: int = 100

    def interval_ms(self, tier: Column) -> Column:
        """Return the interval for a tier, in milliseconds."""
        return F.greatest(
            F.lit(self.floor_ms), self.start_ms - self.step_ms * (tier - 1)
        )


@dataclass(frozen=True)
class ScoringScheme:
    """Scoring configuration: base points by unit count, units per tier and interval schedule."""

    rates: Mapping[int, int] = field(default_factory=ROW_POINTS.copy)
    tier_size: int = 10
    schedule: IntervalSchedule = IntervalSchedule()

    def rate(self, units: Column) -> Column:
        """Return the base points for a unit count, or zero if it has no configured rate."""
        cases = (F.when(units == count, points) for count, points in self.rates.items())
        return F.coalesce(*cases, F.lit(0)).cast("long")

    def tier(self, total_units: Column) -> Column:
        """Return the tier for ``total_units``. Tiers start at 1 and have no upper limit."""
        return F.call_function("div", total_units, F.lit(self.tier_size)) + 1

    def earned(self, units: Column, units_before: Column) -> Column:
        """Return the points for ``units``, using the tier reached before they were added."""
        return self.rate(units) * self.tier(units_before)

    def standing(self, total_units: Column) -> dict[str, Column]:
        """Return the ``tier`` and ``interval_ms`` columns for ``total_units``."""
        tier = self.tier(total_units)
        return {"tier": tier, "interval_ms": self.schedule.interval_ms(tier)}


GAME_SCORING_SCHEME = ScoringScheme()
