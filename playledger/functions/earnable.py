"""Determine exactly which scores are achievable for a given number of cleared rows.

Small totals are enumerated. Tier boundaries and maximum-size clears realign every `_PERIOD` rows.
From the second period on, every multiple of the score step between the minimum and maximum score
is achievable, and both bounds grow with a constant second difference per period.
"""

from math import gcd, lcm

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.tiers import GAME_SCORING_SCHEME

SCORE_STEP = gcd(*GAME_SCORING_SCHEME.rates.values())

_PERIOD = lcm(GAME_SCORING_SCHEME.tier_size, max(GAME_SCORING_SCHEME.rates))

# At or above this row count, even the minimum score exceeds the bigint range.
_ROW_COUNT_UPPER_BOUND = 2**31


def _enumerate_scores(n_totals: int) -> list[set[int]]:
    """Return the achievable scores, in units of `SCORE_STEP`, for each row total from zero."""
    scores = [
        {0},
        *(set() for _ in range(n_totals - 1 + max(GAME_SCORING_SCHEME.rates))),
    ]
    for prev_total in range(n_totals):
        tier = prev_total // GAME_SCORING_SCHEME.tier_size + 1
        for n_cleared, points in GAME_SCORING_SCHEME.rates.items():
            scores[prev_total + n_cleared] |= {
                s + points // SCORE_STEP * tier for s in scores[prev_total]
            }
    return scores[:n_totals]


def _extrapolate(values: list[int], n_rows: Column) -> Column:
    """Extrapolate the value for any row total from the values for the first four periods."""
    n_rows = F.least(n_rows, F.lit(_ROW_COUNT_UPPER_BOUND))
    phase = (n_rows % _PERIOD).cast("int")
    periods = F.call_function("div", n_rows, F.lit(_PERIOD)) - 1
    initial, a, b, c = (
        F.get(F.lit(values), phase + period * _PERIOD) for period in range(4)
    )
    extrapolated = (
        a
        + periods * (b - a)
        + F.shiftright(periods * (periods - 1), 1) * (c - 2 * b + a)
    )
    return F.when(periods < 0, initial).otherwise(extrapolated)


def score_verdict(score: Column, n_rows: Column) -> Column:
    """Return ``plausible`` if some sequence of clears earns the score, else a rejection reason."""
    scores_by_total = _enumerate_scores(4 * _PERIOD)
    gaps = [
        f"{total}:{missing * SCORE_STEP}"
        for total, scores in enumerate(scores_by_total)
        for missing in set(range(min(scores), max(scores))) - scores
    ]
    min_steps, max_steps = (
        _extrapolate(list(map(agg_fn, scores_by_total)), n_rows)
        for agg_fn in (min, max)
    )
    steps = F.call_function("div", score, F.lit(SCORE_STEP))
    remainder = score % SCORE_STEP
    return (
        F.when(steps < min_steps, "too_low")
        .when(steps + (remainder > 0).cast("long") > max_steps, "too_high")
        .when(remainder != 0, "off_step")
        .when(F.concat_ws(":", n_rows, score).isin(gaps), "in_a_gap")
        .otherwise("plausible")
    )
