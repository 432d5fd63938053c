"""The command line: ``python -m playledger <job, report or live> ...``.

The cluster and its sizes come from Spark's own configuration, so the same commands run under
``spark-submit``. Arguments and help texts are those of the functions and classes listed here.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from playledger import bookings, reservations, settings, stock
from playledger.boards import (
    advice,
    cavities,
    cells,
    claims,
    moves,
    rebuild,
    review,
    settle,
)
from playledger.boards import reports as board_reports
from playledger.console import archive, transcripts
from playledger.console import reports as console_reports
from playledger.games import incremental, inputs, scoring, views
from playledger.games import reports as game_reports
from playledger.models import (
    abandonment,
    anomalies,
    bots,
    difficulty,
    next_event,
    styles,
    topout,
)
from playledger.passwords import current, exposure, prompts
from playledger.passwords import reports as password_reports
from playledger.players import activity, experiments
from playledger.sources.store import Store
from playledger.streaming.allocation import LiveAllocation
from playledger.streaming.boards import LiveCells, LiveClaimChecks
from playledger.streaming.console import LiveEcho, LiveTakeUntil
from playledger.streaming.event_time import EventTimeJob
from playledger.streaming.games import LiveGravity, LiveIdleTimeouts, LiveScores
from playledger.streaming.ingest import EventIngest
from playledger.streaming.invalidations import LiveInvalidations
from playledger.streaming.job import LiveJob
from playledger.streaming.lateness import late_arrival_profile
from playledger.streaming.loyalty import LiveLoyalty
from playledger.streaming.outages import LiveOutages
from playledger.streaming.passwords import (
    LivePasswordSetup,
    LiveRejectionRates,
    LiveValidation,
)

JOBS = {
    "echo": transcripts.run_echo,
    "import-lines": transcripts.run_line_import,
    "export-lines": transcripts.run_line_export,
    "archive-lines": archive.run_archive,
    "password-setup": prompts.run_password_setup,
    "split-attempts": prompts.run_policy_split,
    "merge-passwords": current.run_password_merge,
    "screen-reuse": exposure.run_reuse_screen,
    "score-games": scoring.run_game_scoring,
    "merge-scores": incremental.run_incremental_scores,
    "sketch-activity": activity.run_activity_sketches,
    "audit-cells": cells.run_board_audit,
    "upsert-cells": cells.run_cell_upsert,
    "cell-history": cells.run_cell_history,
    "settle-boards": settle.run_board_settle,
    "rebuild-boards": rebuild.run_board_rebuild,
    "advise-moves": advice.run_move_advice,
    "review-moves": review.run_move_review,
    "book-calendars": bookings.run_bookings,
    "reserve-cells": reservations.run_reservations,
    "train-bots": bots.run_bot_training,
    "train-abandonment": abandonment.run_abandonment_training,
    "train-topout": topout.run_topout_training,
    "train-next-event": next_event.run_next_event_training,
    "cluster-styles": styles.run_style_clustering,
    "fit-difficulty": difficulty.run_difficulty_fit,
}

REPORTS = (
    transcripts.rendered_turns,
    console_reports.lines_until_sentinel,
    console_reports.session_summary,
    console_reports.frequent_lines,
    archive.archived_session,
    archive.archive_mismatches,
    password_reports.attempt_verdicts,
    password_reports.violations_by_channel,
    password_reports.first_passwords,
    password_reports.retry_funnel,
    password_reports.violation_transitions,
    password_reports.policy_change_impact,
    password_reports.rejection_bursts,
    exposure.reused_passwords,
    exposure.echoed_password_leaks,
    exposure.linked_accounts,
    views.enriched_locks,
    views.game_numbers,
    views.counted_events,
    views.lifetime_points,
    views.next_locks,
    views.sideways_balance,
    views.gravity_ticks,
    game_reports.daily_leaderboard,
    game_reports.tier_progression,
    game_reports.clear_streaks,
    game_reports.piece_fairness,
    game_reports.piece_droughts,
    game_reports.release_health,
    inputs.event_transitions,
    inputs.frequent_input_sequences,
    inputs.input_gap_quantiles,
    anomalies.unusual_games,
    experiments.experiment_arms,
    experiments.experiment_readout,
    activity.peak_concurrency,
    activity.player_retention,
    activity.active_players,
    claims.claimed_cells,
    claims.claim_verdicts,
    claims.claim_shifts,
    claims.claim_slack,
    claims.claims_as_of,
    claims.claim_conflicts,
    claims.claim_outcomes,
    board_reports.dense_boards,
    board_reports.full_row_counts,
    board_reports.compacted_cells,
    board_reports.board_profile,
    board_reports.occupancy_heatmap,
    board_reports.free_runs,
    board_reports.saved_score_audit,
    cavities.sealed_cavities,
    moves.best_drop_lane,
    moves.reachable_landings,
    moves.rotation_kicks,
    review.floating_placements,
    late_arrival_profile,
    stock.stock_balance,
    bookings.supplier_calendars,
    reservations.order_reservations,
)

LIVE_JOBS = {
    "ingest": EventIngest,
    "take-until": LiveTakeUntil,
    "echo": LiveEcho,
    "validate": LiveValidation,
    "password-setup": LivePasswordSetup,
    "rejection-rates": LiveRejectionRates,
    "scores": LiveScores,
    "gravity": LiveGravity,
    "idle-timeouts": LiveIdleTimeouts,
    "cells": LiveCells,
    "claim-checks": LiveClaimChecks,
    "invalidations": LiveInvalidations,
    "allocation": LiveAllocation,
    "loyalty": LiveLoyalty,
    "outages": LiveOutages,
}

_DURATION_HELP = {
    "delay": "how long to wait for rows that are out of order",
    "patience": "how long an input may be silent before time passes without it",
    "interval": "how long a source may be silent before each alarm",
}


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    """What a function or class takes after the session."""
    return list(inspect.signature(target).parameters.values())[1:]


def _call_target(spark: SparkSession, arguments: argparse.Namespace):
    names = (parameter.name for parameter in _get_parameters(arguments.target))
    return arguments.target(spark, **{name: getattr(arguments, name) for name in names})


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = _call_target(spark, arguments)
    if arguments.output is None:
        report.show(truncate=60)
        return
    with Store(spark, arguments.output).publish() as version:
        version.write("report", report)
    print(version.folder)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _call_target(spark, arguments)
    store = Store(spark, arguments.output)
    if store.n_versions():
        print(store.latest().folder)


def _run_live(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = _call_target(spark, arguments)
    paths = [getattr(arguments, table.name) for table in job.inputs]
    if arguments.every:
        job.start(*paths, processingTime=arguments.every).awaitTermination()
    elif arguments.backfill:
        job.backfill(*paths)
    elif arguments.finish:
        job.finish(*paths)
    else:
        job.catch_up(*paths)


def _add_command(commands, name: str, target: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(target).replace("`", "")
    summary = description.partition("\n")[0].replace("%", "%%")
    command = commands.add_parser(name, help=summary, description=description)
    command.set_defaults(target=target)
    for table in getattr(target, "inputs", ()):
        command.add_argument(
            table.name, help="the folder in which this log's files arrive"
        )
    for parameter in _get_parameters(target):
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.annotation is str:
            command.add_argument(parameter.name)
        elif parameter.annotation is bool:
            command.add_argument(option, action="store_true")
        elif parameter.annotation is int:
            command.add_argument(option, type=int, default=parameter.default)
        elif parameter.name in _DURATION_HELP:
            command.add_argument(
                option,
                metavar="SECONDS",
                type=lambda seconds: timedelta(seconds=float(seconds)),
                default=parameter.default,
                help=_DURATION_HELP[parameter.name],
            )
    return command


def _add_live_options(command: argparse.ArgumentParser, job: type[LiveJob]) -> None:
    command.set_defaults(finish=False)
    mode = command.add_mutually_exclusive_group()
    mode.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. every '1 minute'"
    )
    mode.add_argument(
        "--backfill", action="store_true", help="replay logs that are complete"
    )
    if issubclass(job, EventTimeJob):
        mode.add_argument(
            "--finish", action="store_true", help="release all waiting rows and end"
        )


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="playledger")
    kinds = parser.add_subparsers(required=True)

    def add_kind(name: str, summary: str, run: Callable):
        kind = kinds.add_parser(name, help=summary, description=summary)
        kind.set_defaults(run=run)
        return kind.add_subparsers(required=True, metavar="NAME")

    jobs = add_kind(
        "job", "Run a batch job and print the folder that it published.", _run_job
    )
    for name, job in JOBS.items():
        _add_command(jobs, name, job)

    reports = add_kind(
        "report", "Compute a report from a folder of tables.", _run_report
    )
    for report in REPORTS:
        command = _add_command(reports, report.__name__.replace("_", "-"), report)
        command.add_argument(
            "--output", help="publish all rows here instead of showing the first"
        )

    live = add_kind(
        "live", "Resume a streaming job; by default, until it is caught up.", _run_live
    )
    for name, live_job in LIVE_JOBS.items():
        _add_live_options(_add_command(live, name, live_job), live_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = build_parser().parse_args(argv)
    arguments.run(settings.session_builder("playledger").getOrCreate(), arguments)
