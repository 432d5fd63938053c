"""Operators on each key's ordered rows. All conditions treat null as false."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.tiers import GAME_SCORING_SCHEME, ScoringScheme, non_negative
from playledger.plans.timeline import Timeline, previous_non_null, total, next_non_null


def holds(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def mark_stopped(timeline: Timeline, stop: Column) -> Timeline:
    """Add ``stopped``: whether an earlier row with the same key matched ``stop``."""
    flagged = timeline.scan(stopped=previous_non_null(F.when(stop, True)))
    return flagged.with_columns(stopped=F.col("stopped").isNotNull())


def take_until(timeline: Timeline, stop: Column, inclusive: bool = False) -> Timeline:
    """Keep each key's rows before its first ``stop`` row, including that row if ``inclusive``."""
    prefix = mark_stopped(timeline, stop).where(~F.col("stopped")).drop("stopped")
    return prefix if inclusive else prefix.where(~holds(stop))


def first_accepted(timeline: Timeline, condition: Column) -> DataFrame:
    """Return each key's first row matching ``condition`` and the number of attempts it took.

    ``accepted`` is a struct of that row's order columns, or null if no row matches.
    ``n_attempts`` counts the rows up to and including the match (all rows if there is none),
    and ``n_ignored`` counts the rest.
    """
    is_processed = ~F.col("stopped")
    is_first_match = is_processed & holds(condition)
    order_values = F.struct(
        *(F.max(F.when(is_first_match, F.col(c))).alias(c) for c in timeline.order)
    )
    return (
        mark_stopped(timeline, condition)
        .rows.groupBy(*timeline.keys)
        .agg(
            F.when(F.bool_or(is_first_match), order_values).alias("accepted"),
            F.count_if(is_processed).alias("n_attempts"),
            F.count_if(~is_processed).alias("n_ignored"),
        )
    )


def sessionize(timeline: Timeline, reset: Column, name: str = "session_no") -> Timeline:
    """Add a session number that starts at 0 and increments on each ``reset`` row."""
    return timeline.scan(**{name: total(reset)})


def mark_gated(
    timeline: Timeline, stop: Column, reset: Column, session: str | None = None
) -> Timeline:
    """Add ``counted``, which is false only for rows strictly between a stop and the next reset.

    If given, ``session`` names a session number column (see `sessionize`) added in the same pass.
    """
    session_scan = {session: total(reset)} if session else {}
    gated = timeline.scan(
        _shut=previous_non_null(F.when(stop, True).when(reset, False)), **session_scan
    )
    is_counted = holds(reset) | ~holds(F.col("_shut"))
    return gated.with_columns(counted=is_counted).drop("_shut")


def gate_after_stop(
    timeline: Timeline, stop: Column, reset: Column, session: str | None = None
) -> Timeline:
    """Drop the rows strictly between a stop and the next reset. See `mark_gated`."""
    return (
        mark_gated(timeline, stop, reset, session)
        .where(F.col("counted"))
        .drop("counted")
    )


def with_next(timeline: Timeline, columns: Sequence[str]) -> Timeline:
    """Add ``next_<column>`` from the key's following row; null on its last row."""
    with_lead = timeline.scan(_next=next_non_null(F.struct(*columns)))
    return with_lead.with_columns(
        **{f"next_{c}": F.col("_next")[c] for c in columns}
    ).drop("_next")


def tiered_earnings(
    timeline: Timeline,
    units: Column,
    scheme: ScoringScheme = GAME_SCORING_SCHEME,
    within: str | None = None,
    initial_units: Column | int = 0,
) -> Timeline:
    """Add each row's ``units``, the running ``total_units`` and the points it ``earned``.

    The tier depends only on the total, so a running sum suffices and no sequential fold is needed.
    """
    with_totals = timeline.with_columns(units=non_negative(units))
    with_totals = with_totals.scan(within=within, total_units=total(F.col("units")))
    cumulative_units = F.col("total_units") + initial_units
    earned = scheme.earned(F.col("units"), cumulative_units - F.col("units"))
    return with_totals.with_columns(total_units=cumulative_units, earned=earned)


def tiered_accrual(
    timeline: Timeline,
    units: Column,
    scheme: ScoringScheme = GAME_SCORING_SCHEME,
    within: str | None = None,
    initial_units: Column | int = 0,
    initial_points: Column | int = 0,
) -> Timeline:
    """Extend `tiered_earnings` with the ``points``, ``tier`` and ``interval_ms`` after each row."""
    earnings = tiered_earnings(timeline, units, scheme, within, initial_units)
    accrued = earnings.scan(within=within, points=total(F.col("earned")))
    tier_columns = scheme.standing(F.col("total_units"))
    return accrued.with_columns(points=F.col("points") + initial_points, **tier_columns)
