"""Reports on scores, difficulty and piece distribution."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.clock import MILLISECOND, elapsed
from playledger.functions.tiers import GAME_SCORING_SCHEME
from playledger.games.events import (
    PIECE_KINDS,
    RESET_EVENTS,
    STOP_EVENTS,
    affects_score,
    cleared_rows,
    sessionize_games,
    is_known_piece_lock,
    is_type,
    player_timeline,
    sessionize_scoring_events,
)
from playledger.games.scoring import game_totals
from playledger.operators.ranking import lower_median, top_per_group
from playledger.plans.timeline import running_min, total, next_non_null
from playledger.sources.scratch import materialize
from playledger.sources.tables import GAME_EVENTS, PLAYERS

LEADERBOARD_SIZE = 10

# Chi-square critical value for six degrees of freedom at a significance level of 0.001.
BIAS_THRESHOLD = 22.458

# A drought is at least this many consecutive pieces without a given kind.
DROUGHT_PIECES = 20


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten players, ranked by the best game they started that day."""
    games = sessionize_scoring_events(GAME_EVENTS.load(spark, data_dir))
    totals = game_totals(games, F.min("ts").cast("date").alias("game_day"))
    best_scores = totals.groupBy("game_day", "player_id").agg(
        F.max("points").alias("points")
    )
    leaders = top_per_group(
        best_scores, ["game_day"], [F.desc("points"), "player_id"], LEADERBOARD_SIZE
    )
    enriched = leaders.join(PLAYERS.load(spark, data_dir), "player_id", "left")
    return enriched.select("game_day", "place", "player_id", "points", "handle")


def tier_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games that reach each tier and those lost in it, with the median time to reach it."""
    running_totals = sessionize_scoring_events(GAME_EVENTS.load(spark, data_dir)).scan(
        within="game_no",
        started_at=running_min(F.col("ts")),
        total_units=total(cleared_rows()),
    )
    # Also emit the tier before each event, or a game whose first event levels up would miss tier 1.
    units_after = F.col("total_units")
    tiers = F.array(
        GAME_SCORING_SCHEME.tier(units_after - cleared_rows()),
        GAME_SCORING_SCHEME.tier(units_after),
    )
    game_tiers = (
        running_totals.rows.withColumn("tier", F.explode(tiers))
        .groupBy("player_id", "game_no", "tier")
        .agg(
            elapsed(F.min("started_at"), F.min("ts"), MILLISECOND).alias("entry_ms"),
            F.bool_or(is_type("game_over")).alias("lost"),
        )
    )
    histogram = materialize(
        game_tiers.groupBy("tier", "entry_ms").agg(
            F.count("*").alias("n_games"), F.count_if("lost").alias("n_lost")
        )
    )
    counts = histogram.groupBy("tier").agg(
        *(F.sum(c).alias(c) for c in ("n_games", "n_lost"))
    )
    medians = lower_median(histogram, ["tier"], "entry_ms", weight="n_games")
    return counts.join(medians.withColumnRenamed("median", "median_entry_ms"), "tier")


def clear_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive row-clearing locks within a game."""
    events = GAME_EVENTS.load(spark, data_dir).where(
        is_type("lock", *RESET_EVENTS, *STOP_EVENTS)
    )
    locks = sessionize_games(player_timeline(events, "event_type", "cleared")).where(
        is_type("lock")
    )
    clears = locks.scan(n_misses=total(cleared_rows() == 0)).where(cleared_rows() > 0)
    streaks = clears.rows.groupBy("player_id", "game_no", "n_misses").agg(
        F.min(clears.place).event_id.alias("first_event_id"),
        F.max(clears.place).event_id.alias("last_event_id"),
        F.count("*").alias("n_locks"),
        F.sum("cleared").alias("total_units"),
    )
    return streaks.where(F.col("n_locks") > 1).select(
        "first_event_id",
        "last_event_id",
        "player_id",
        "game_no",
        "n_locks",
        "total_units",
    )


def piece_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test for a uniform piece distribution in each client release."""
    deals = GAME_EVENTS.load(spark, data_dir).where(is_known_piece_lock())
    counts = (
        deals.select("event_id", "app_version", "kind")
        .distinct()
        .groupBy("app_version")
        .agg(
            F.count("*").alias("n_deals"),
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in PIECE_KINDS),
        )
    )
    expected = F.col("n_deals") / len(PIECE_KINDS)
    chi_square = reduce(
        add, ((F.col(kind) - expected) ** 2 / expected for kind in PIECE_KINDS)
    )
    rarest = F.least(
        *(F.struct(F.col(k).alias("n"), F.lit(k).alias("kind")) for k in PIECE_KINDS)
    )
    return counts.select(
        "app_version",
        "n_deals",
        chi_square.alias("chi_square"),
        rarest.kind.alias("rarest_kind"),
        (chi_square > BIAS_THRESHOLD).alias("biased"),
    )


def piece_droughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait, in pieces, between deals of each kind, and how often it is a drought.

    Uniform counts do not prove that deals are independent. If they are, ``drought_share`` is
    close to ``expected_share``; a 7-bag randomizer would produce no droughts.

    Waits that are right-censored by the end of a player's log tend to be long, so they must be
    included. The share is computed over the ``n_observed`` deals followed by enough pieces to
    detect a drought, and ``mean_wait`` is the total wait divided by the number of completed waits.
    """
    kind, deal_no = F.col("kind"), F.col("deal_no")
    deals = GAME_EVENTS.load(spark, data_dir).where(is_known_piece_lock())
    next_deals = {
        f"next_{k}": next_non_null(F.when(kind == k, deal_no)) for k in PIECE_KINDS
    }
    numbered = (
        player_timeline(deals, "kind")
        .scan(deal_no=total(F.lit(1)), followed=next_non_null(F.lit(True)))
        .scan(
            last_no=next_non_null(F.when(F.col("followed").isNull(), deal_no)),
            **next_deals,
        )
    )
    n_remaining = F.coalesce("last_no", deal_no) - deal_no
    next_of_kind = F.coalesce(
        *(F.when(kind == k, F.col(f"next_{k}")) for k in PIECE_KINDS)
    )
    wait = F.coalesce(next_of_kind - deal_no - 1, n_remaining)
    n_observed = F.count_if(n_remaining >= DROUGHT_PIECES)
    return numbered.rows.groupBy("kind").agg(
        n_observed.alias("n_observed"),
        F.try_divide(F.sum(wait), F.count(next_of_kind)).alias("mean_wait"),
        F.max(wait).alias("longest_wait"),
        F.try_divide(F.count_if(wait >= DROUGHT_PIECES), n_observed).alias(
            "drought_share"
        ),
        F.lit((1 - 1 / len(PIECE_KINDS)) ** DROUGHT_PIECES).alias("expected_share"),
    )


def release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the games started on each client release: count, mean points and outcomes.

    A game that ends without a game over, quit or restart suggests a crash or missing
    events. Games with no reported start or restart event are excluded.
    """
    events = GAME_EVENTS.load(spark, data_dir).where(affects_score())
    is_reset = is_type(*RESET_EVENTS)
    games = sessionize_games(
        player_timeline(events, "event_type", "cleared", "app_version")
    ).scan(next_opening=next_non_null(F.when(is_reset, F.col("event_type"))))
    outcome = (
        F.when(F.bool_or(is_type("game_over")), "lost")
        .when(F.bool_or(is_type("quit")), "quit")
        .when(F.bool_or(F.col("next_opening") == "restart"), "restarted")
        .otherwise("cut_off")
    )
    release = F.max(F.when(is_reset, F.col("app_version"))).alias("app_version")
    outcome_counts = (
        F.count_if(F.col("ending") == name).alias(f"n_{name}")
        for name in ("lost", "quit", "restarted", "cut_off")
    )
    return (
        game_totals(games, release, outcome.alias("ending"))
        .where(F.col("game_no") > 0)
        .groupBy("app_version")
        .agg(
            F.count("*").alias("n_games"),
            F.avg("points").alias("mean_points"),
            *outcome_counts,
        )
        .withColumn("cut_off_share", F.col("n_cut_off") / F.col("n_games"))
    )
