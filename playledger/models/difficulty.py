"""Estimate the effect of the fall interval on losses and retention, and rank candidate schedules.

Only skilled players reach the short intervals, so survivorship bias makes a naive comparison find
that speed *prevents* losses. That bias grows smoothly with the rows cleared, while speed jumps at
each new tier. The loss model therefore controls for smooth measures of progress, including a
smoothed speed curve, and adds ``extra_speed``, the residual of the actual speed against that curve.
The coefficient of ``extra_speed`` estimates the effect of speed.

A game's final speed is just a proxy for its length, so the interval is assumed to affect retention
only through game length and whether the game was lost.

Candidate schedules are scored on the outcomes that the two models predict for them. The ranking
suggests what to test in an experiment. A schedule is ``proposed`` over the current one only if the
speed effect is ``conclusive`` and the schedule's ``gain`` is more than twice its ``gain_error``.

All games are included. Those that end within the opening pieces, before gravity alone could fill a
board, are assumed to do so at their observed rate under any schedule. The current interval is
constant from 105 rows on, so all later pieces are pooled into one stage of the fit.
"""

from dataclasses import astuple, replace
from itertools import product
from math import ceil, hypot

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.functions.constants import constant_rows
from playledger.functions.tiers import GAME_SCORING_SCHEME, ROW_POINTS, IntervalSchedule
from playledger.games.events import (
    RESET_EVENTS,
    STOP_EVENTS,
    cleared_rows,
    sessionize_games,
    is_type,
    player_timeline,
)
from playledger.models.logistic import LogisticModel
from playledger.operators.sequences import holds
from playledger.plans.skew import skew_join
from playledger.plans.timeline import total
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import GAME_EVENTS, PLAYERS

RETURN_DAYS = 7

# Candidates stay within the observed range of intervals to avoid extrapolation.
SCHEDULE = ("start_ms", "step_ms", "floor_ms")
CANDIDATES = tuple(product((600, 700, 800), (30, 50, 70, 90), (100, 200, 300)))

_GAME_KEYS = ("player_id", "game_no")
_REG_PARAM = 1e-4
_SKILL_BANDS_PER_UNIT = 4
_RANKING_SCHEMA = (
    "place int, start_ms int, step_ms int, floor_ms int, mean_pieces double, loss_rate double, "
    "return_rate double, gain double, gain_error double, in_use boolean, proposed boolean"
)

# Every candidate is at its floor from this tier on, so it represents all later tiers.
_LAST_TIER = max(ceil((start - floor) / step) for start, step, floor in CANDIDATES) + 1

# A board almost never fills within this many pieces, regardless of speed.
_OPENING_PIECES = 9

# Midpoint of the first tier whose interval is at the floor; higher row counts are pooled.
_ROWS_AT_FLOOR = 105

# Pseudo-counts that smooth the rows-per-piece rate so that it is never zero.
_PRIOR_ROWS, _PRIOR_PIECES = 2, 10


def _pace_features(
    total_rows: Column, schedule: IntervalSchedule = GAME_SCORING_SCHEME.schedule
) -> dict[str, Column]:
    """Return the loss model features derived from the number of rows cleared."""
    current_schedule = GAME_SCORING_SCHEME.schedule
    tier_size = GAME_SCORING_SCHEME.tier_size
    # The smoothed curve passes through each step's midpoint, so the residuals average to zero.
    smoothed_interval_ms = current_schedule.interval_ms(
        (total_rows + 0.5) / tier_size + 0.5
    )
    interval_ms = schedule.interval_ms(GAME_SCORING_SCHEME.tier(total_rows))
    return {
        "extra_speed": F.log(smoothed_interval_ms / interval_ms),
        "smooth_speed": F.log(current_schedule.start_ms / smoothed_interval_ms),
        "progress": F.least(total_rows / _ROWS_AT_FLOOR, F.lit(1)),
        "at_floor": total_rows >= _ROWS_AT_FLOOR,
    }


def _rows_per_piece(rows: Column, pieces: Column) -> Column:
    return (rows + _PRIOR_ROWS) / (pieces + _PRIOR_PIECES)


def game_spells(events: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per game and cumulative count of cleared rows, excluding known bots.

    ``skill`` is a leave-one-out estimate from the player's other games.
    """
    game_events = events.where(is_type("lock", *RESET_EVENTS, *STOP_EVENTS))
    is_lock = is_type("lock")
    running_totals = sessionize_games(
        player_timeline(game_events, "event_type", "cleared")
    ).scan(within="game_no", total_rows=total(cleared_rows()), piece_no=total(is_lock))
    total_rows = F.least("total_rows", F.lit(_ROWS_AT_FLOOR)).alias("total_rows")
    spells = materialize(
        running_totals.rows.groupBy(*_GAME_KEYS, total_rows).agg(
            F.count_if(is_lock).alias("pieces"),
            F.count_if(is_lock & (F.col("piece_no") > _OPENING_PIECES)).alias(
                "risky_pieces"
            ),
            F.sum(F.least(cleared_rows(), F.lit(max(ROW_POINTS)))).alias("rows"),
            F.bool_or(is_type("game_over")).alias("lost"),
            F.max("ts").cast("date").alias("day"),
        )
    )
    player_totals = (
        spells.groupBy("player_id")
        .agg(F.sum("rows").alias("all_rows"), F.sum("pieces").alias("all_pieces"))
        .join(players.where("is_bot"), "player_id", "left_anti")
    )
    game_window = Window.partitionBy(*_GAME_KEYS)
    other_game_totals = (
        F.col(f"all_{name}") - F.sum(name).over(game_window)
        for name in ("rows", "pieces")
    )
    skill = F.log(_rows_per_piece(*other_game_totals)).alias("skill")
    return skew_join(spells, player_totals, ["player_id"], "inner").select(
        *spells.columns, skill
    )


def fit_loss_model(spells: DataFrame) -> tuple[LogisticModel, float | None]:
    """Fit the per-piece loss probability after the opening.

    Returns the model and the standard error of its ``extra_speed`` coefficient.
    """
    n_lost = F.col("lost").cast("long")
    weight = F.col("n")
    pace_features = _pace_features(F.col("total_rows"))
    outcomes = F.stack(
        F.lit(2), F.lit(True), n_lost, F.lit(False), F.col("risky_pieces") - n_lost
    )
    trials = materialize(
        spells.where(F.col("risky_pieces") > 0)
        .select(
            "total_rows",
            F.round("skill", 1).alias("skill"),
            outcomes.alias("lost", "n"),
        )
        .groupBy("total_rows", "skill", "lost")
        .agg(F.sum(weight).alias("n"))
        .where(weight > 0)
        .withColumns(pace_features)
    )
    model = LogisticModel.fit(
        trials, [*pace_features, "skill"], "lost", _REG_PARAM, weight
    )
    return model, model.standard_errors(trials, weight).get("extra_speed")


def _aggregate_games(spells: DataFrame) -> DataFrame:
    return spells.groupBy(*_GAME_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("pieces", "rows")),
        *(F.max(name).alias(name) for name in ("lost", "day", "skill")),
    )


def fit_retention_model(games: DataFrame) -> tuple[LogisticModel, dict[str, float]]:
    """Fit the probability of returning 1 to `RETURN_DAYS` days after a game, given its outcome.

    Right-censored games, too close to the end of the log to label, are excluded. Returns the model
    and its standard errors.
    """
    last_day = F.lit(games.agg(F.max("day")).first()[0]).cast("date")
    next_visit = F.lead("day").over(Window.partitionBy("player_id").orderBy("day"))
    returned = holds(F.datediff(next_visit, "day") <= RETURN_DAYS)
    visits = (
        games.select("player_id", "day").distinct().withColumn("returned", returned)
    )
    uncensored_visits = visits.where(F.datediff(last_day, "day") >= RETURN_DAYS)
    examples = skew_join(games, uncensored_visits, ["player_id", "day"], "inner")
    examples = materialize(examples.withColumn("log_pieces", F.log1p("pieces")))
    model = LogisticModel.fit(
        examples, ["skill", "lost", "log_pieces"], "returned", _REG_PARAM
    )
    return model, model.standard_errors(examples, F.lit(1))


def skill_bands(games: DataFrame) -> DataFrame:
    """Aggregate short-game outcomes, pieces per tier and the long-game quit rate by skill band."""
    pieces, lost = F.col("pieces"), F.col("lost")
    is_short = pieces <= _OPENING_PIECES
    pieces_at_risk = F.sum(F.greatest(pieces - _OPENING_PIECES, F.lit(0)))
    clear_rate = _rows_per_piece(F.sum("rows"), F.sum(pieces))
    return games.groupBy(
        F.rint(F.col("skill") * _SKILL_BANDS_PER_UNIT).alias("band")
    ).agg(
        F.avg("skill").alias("skill"),
        F.count_if(is_short).alias("n_short"),
        F.avg(F.when(is_short, pieces)).alias("short_pieces"),
        F.avg(F.when(is_short, lost.cast("int"))).alias("short_loss_rate"),
        F.count_if(~is_short).alias("n_long"),
        (GAME_SCORING_SCHEME.tier_size / clear_rate).alias("tier_pieces"),
        ((F.count_if(~is_short & ~lost) + 1) / (pieces_at_risk + _PRIOR_PIECES)).alias(
            "leave_rate"
        ),
    )


def project_schedules(
    bands: DataFrame, loss_model: LogisticModel, retention_model: LogisticModel
) -> dict[tuple[int, ...], Row]:
    """Project each candidate's per-game ``mean_pieces``, ``loss_rate`` and ``return_rate``.

    After the opening (tier 0), the per-piece hazard of losing or quitting is constant within each
    tier. This gives the share of games ending in each tier, which weights the average outcomes.
    All games that reach `_LAST_TIER` end there, after 1 / hazard more pieces on average.
    """
    tier = F.col("tier")
    tier_pieces = F.col("tier_pieces")
    hazard = F.col("end_rate")
    tier_midpoint = (
        F.greatest(tier, F.lit(1)) * GAME_SCORING_SCHEME.tier_size
        - GAME_SCORING_SCHEME.tier_size // 2
    )
    tiers = (
        bands.select("*", constant_rows(SCHEDULE, CANDIDATES))
        .withColumn("tier", F.explode(F.sequence(F.lit(0), F.lit(_LAST_TIER))))
        .withColumns(
            _pace_features(tier_midpoint, IntervalSchedule(*map(F.col, SCHEDULE)))
        )
        .withColumn("end_rate", loss_model.probability() + F.col("leave_rate"))
    )

    def select_by_stage(opening: Column, middle: Column, tail: Column) -> Column:
        return (
            F.when(tier == 0, opening).when(tier < _LAST_TIER, middle).otherwise(tail)
        )

    pieces_at_risk = F.least(
        tier_pieces, F.greatest(tier * tier_pieces - _OPENING_PIECES, F.lit(0))
    )
    tier_hazard = hazard * pieces_at_risk
    cumulative_hazard = F.sum(tier_hazard).over(
        Window.partitionBy(*SCHEDULE, "band").orderBy(tier)
    )
    n_reaching = F.col("n_long") * F.exp(tier_hazard - cumulative_hazard)
    n_ending = select_by_stage(
        F.col("n_short"), n_reaching * -F.expm1(-tier_hazard), n_reaching
    )
    pieces_played = (tier - 1) * tier_pieces
    game_length = select_by_stage(
        F.col("short_pieces"),
        pieces_played + tier_pieces / 2,
        pieces_played + 1 / hazard,
    )
    long_pieces = _OPENING_PIECES + 1 / hazard
    long_loss_rate = 1 - F.col("leave_rate") / hazard
    loss_rate = select_by_stage(
        F.col("short_loss_rate"), long_loss_rate, long_loss_rate
    )
    retention_after_loss, retention_after_quit = (
        retention_model.probability(lost=F.lit(lost), log_pieces=F.log1p(game_length))
        for lost in (True, False)
    )
    outcomes = {
        "mean_pieces": select_by_stage(F.col("short_pieces"), long_pieces, long_pieces),
        "loss_rate": loss_rate,
        "return_rate": loss_rate * retention_after_loss
        + (1 - loss_rate) * retention_after_quit,
    }
    weighted_means = (
        (F.sum(F.col("ending") * value) / F.sum("ending")).alias(name)
        for name, value in outcomes.items()
    )
    candidates = (
        tiers.withColumn("ending", n_ending).groupBy(*SCHEDULE).agg(*weighted_means)
    )
    return {row[: len(SCHEDULE)]: row for row in candidates.collect()}


def _perturb_weight(
    model: LogisticModel, feature: str, std_error: float | None
) -> LogisticModel:
    return replace(
        model,
        weights={**model.weights, feature: model.weights[feature] + (std_error or 0)},
    )


def _rank_schedules(
    base_projection: dict, perturbed_projections: list[dict], is_significant: bool
) -> list[dict]:
    """Rank candidates by descending ``return_rate``, with their gains over the current schedule.

    Each of ``perturbed_projections`` has one coefficient shifted by its standard error.
    """
    current_schedule = astuple(GAME_SCORING_SCHEME.schedule)

    def compute_gain(
        schedule: tuple[int, ...], projection: dict = base_projection
    ) -> float:
        return (
            projection[schedule].return_rate - projection[current_schedule].return_rate
        )

    ranked = sorted(
        base_projection, key=lambda schedule: (-compute_gain(schedule), schedule)
    )
    gain_errors = {
        s: hypot(*(compute_gain(s, p) - compute_gain(s) for p in perturbed_projections))
        for s in ranked
    }
    proposed = next(
        (s for s in ranked if is_significant and compute_gain(s) > 2 * gain_errors[s]),
        current_schedule,
    )
    return [
        base_projection[s].asDict()
        | {"place": rank, "gain": compute_gain(s), "gain_error": gain_errors[s]}
        | {"in_use": s == current_schedule, "proposed": s == proposed}
        for rank, s in enumerate(ranked, start=1)
    ]


def run_difficulty_fit(
    spark: SparkSession, events: str, players: str, output: str
) -> Version:
    """Publish the ``losing`` and ``returning`` models and the ranked candidate ``schedules``."""
    spells = materialize(
        game_spells(GAME_EVENTS.read(spark, events), PLAYERS.read(spark, players))
    )
    games = _aggregate_games(spells)
    (loss_model, speed_error), (retention_model, retention_errors) = fit_loss_model(
        spells
    ), fit_retention_model(games)
    speed_effect = loss_model.weights["extra_speed"]
    bands = materialize(skill_bands(games))
    is_significant = speed_error is not None and abs(speed_effect) > 2 * speed_error
    variants = [
        (loss_model, retention_model),
        (_perturb_weight(loss_model, "extra_speed", speed_error), retention_model),
        *(
            (
                loss_model,
                _perturb_weight(retention_model, name, retention_errors.get(name)),
            )
            for name in ("lost", "log_pieces")
        ),
    ]
    base_projection, *perturbed_projections = (
        project_schedules(bands, *models) for models in variants
    )
    schema = to_arrow_schema(StructType.fromDDL(_RANKING_SCHEMA))
    ranking = pa.Table.from_pylist(
        _rank_schedules(base_projection, perturbed_projections, is_significant), schema
    )
    summary_columns = {
        "speed_effect_on_loss": F.lit(speed_effect),
        "speed_effect_error": F.lit(speed_error).cast("double"),
        "conclusive": F.lit(is_significant),
        "loss_effect_on_return": F.lit(retention_model.weights["lost"]),
        "length_effect_on_return": F.lit(retention_model.weights["log_pieces"]),
    }
    with Store(spark, output).publish() as version:
        loss_model.write(version, "losing")
        retention_model.write(version, "returning")
        version.write(
            "schedules", spark.createDataFrame(ranking).withColumns(summary_columns)
        )
    return version


def schedule_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate fall schedules, ranked by expected player retention."""
    input_paths = GAME_EVENTS.path(data_dir), PLAYERS.path(data_dir)
    return run_difficulty_fit(
        spark, *input_paths, scratch_folder(spark, "difficulty")
    ).read("schedules")
