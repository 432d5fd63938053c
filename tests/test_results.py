"""Compare every exact batch result with its DuckDB SQL or brute-force reference."""

import pytest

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
from playledger.boards import sql as board_sql
from playledger.console import archive, transcripts
from playledger.console import reports as console_reports
from playledger.console import sql as console_sql
from playledger.games import incremental, inputs, scoring, views
from playledger.games import reports as game_reports
from playledger.games import sql as game_sql
from playledger.passwords import current, exposure, prompts
from playledger.passwords import reports as password_reports
from playledger.passwords import sql as password_sql
from playledger.players import activity, experiments
from playledger.players import sql as player_sql
from playledger.streaming import lateness
from playledger.streaming import sql as live_sql
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_records, query_duckdb
from tests.support.sessions import CONF_BY_DATASET, run_cases_concurrently

SQL_REFERENCES = {
    transcripts.file_transcripts: console_sql.FILE_TRANSCRIPTS,
    transcripts.file_lines: console_sql.FILE_LINES,
    transcripts.exported_line_counts: console_sql.EXPORTED_LINE_COUNTS,
    archive.archive_index: console_sql.ARCHIVE_INDEX,
    transcripts.rendered_turns: console_sql.RENDERED_TURNS,
    console_reports.lines_until_sentinel: console_sql.LINES_UNTIL_SENTINEL,
    console_reports.session_summary: console_sql.SESSION_SUMMARY,
    prompts.prompt_outcomes: password_sql.PROMPT_OUTCOMES,
    prompts.routed_attempts: password_sql.ROUTED_ATTEMPTS,
    current.current_passwords: password_sql.CURRENT_PASSWORDS,
    password_reports.attempt_verdicts: password_sql.ATTEMPT_VERDICTS,
    password_reports.violations_by_channel: password_sql.VIOLATIONS_BY_CHANNEL,
    password_reports.first_passwords: password_sql.FIRST_PASSWORDS,
    password_reports.retry_funnel: password_sql.RETRY_FUNNEL,
    password_reports.violation_transitions: password_sql.VIOLATION_TRANSITIONS,
    password_reports.policy_change_impact: password_sql.POLICY_CHANGE_IMPACT,
    password_reports.rejection_bursts: password_sql.REJECTION_BURSTS,
    exposure.reused_passwords: password_sql.REUSED_PASSWORDS,
    exposure.echoed_password_leaks: password_sql.ECHOED_PASSWORD_LEAKS,
    exposure.linked_accounts: password_sql.LINKED_ACCOUNTS,
    scoring.game_scores: game_sql.GAME_SCORES,
    incremental.score_changes: game_sql.SCORE_CHANGES,
    views.enriched_locks: game_sql.ENRICHED_LOCKS,
    views.game_numbers: game_sql.GAME_NUMBERS,
    views.counted_events: game_sql.COUNTED_EVENTS,
    views.lifetime_points: game_sql.LIFETIME_POINTS,
    views.next_locks: game_sql.NEXT_LOCKS,
    game_reports.daily_leaderboard: game_sql.DAILY_LEADERBOARD,
    game_reports.tier_progression: game_sql.TIER_PROGRESSION,
    game_reports.clear_streaks: game_sql.CLEAR_STREAKS,
    game_reports.piece_fairness: game_sql.PIECE_FAIRNESS,
    game_reports.piece_droughts: game_sql.PIECE_DROUGHTS,
    game_reports.release_health: game_sql.RELEASE_HEALTH,
    inputs.event_transitions: game_sql.EVENT_TRANSITIONS,
    inputs.frequent_input_sequences: game_sql.FREQUENT_INPUT_SEQUENCES,
    experiments.experiment_arms: player_sql.EXPERIMENT_ARMS,
    experiments.experiment_readout: player_sql.EXPERIMENT_READOUT,
    activity.peak_concurrency: player_sql.PEAK_CONCURRENCY,
    activity.player_retention: player_sql.PLAYER_RETENTION,
    settle.settled_boards: board_sql.SETTLED_BOARDS,
    claims.claimed_cells: board_sql.CLAIMED_CELLS,
    claims.claim_verdicts: board_sql.CLAIM_VERDICTS,
    claims.claim_shifts: board_sql.CLAIM_SHIFTS,
    claims.claim_slack: board_sql.CLAIM_SLACK,
    claims.claims_as_of: board_sql.CLAIMS_AS_OF,
    claims.claim_conflicts: board_sql.CLAIM_CONFLICTS,
    cells.audit_counts: board_sql.AUDIT_COUNTS,
    cells.updated_cells: board_sql.UPDATED_CELLS,
    cells.cell_history: board_sql.CELL_HISTORY,
    board_reports.dense_boards: board_sql.DENSE_BOARDS,
    board_reports.full_row_counts: board_sql.FULL_ROW_COUNTS,
    board_reports.compacted_cells: board_sql.COMPACTED_CELLS,
    board_reports.board_profile: board_sql.BOARD_PROFILE,
    board_reports.occupancy_heatmap: board_sql.OCCUPANCY_HEATMAP,
    board_reports.free_runs: board_sql.FREE_RUNS,
    moves.best_drop_lane: board_sql.BEST_DROP_LANE,
    moves.rotation_kicks: board_sql.ROTATION_KICKS,
    bookings.supplier_calendars: bookings.SUPPLIER_CALENDARS,
    reservations.order_reservations: reservations.ORDER_RESERVATIONS,
    lateness.late_arrival_profile: live_sql.LATE_ARRIVAL_PROFILE,
}

BRUTE_FORCE_REFERENCES = {
    views.sideways_balance: brute_force.sideways_balance,
    views.gravity_ticks: brute_force.gravity_ticks,
    stock.stock_balance: brute_force.stock_balance,
    rebuild.rebuilt_boards: brute_force.rebuilt_boards,
    claims.claim_outcomes: brute_force.claim_outcomes,
    cavities.sealed_cavities: brute_force.sealed_cavities,
    moves.reachable_landings: brute_force.reachable_landings,
    review.floating_placements: brute_force.floating_placements,
    review.reviewed_moves: brute_force.reviewed_moves,
    advice.move_advice: brute_force.move_advice,
    board_reports.saved_score_audit: brute_force.saved_score_audit,
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(session, query, tables):
        with settings.overridden(session, CONF_BY_DATASET[tables]):
            return collect_records(query(session, folders[tables]))

    yield from run_cases_concurrently(request, spark, run_query)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_matches_sql_reference(request, results, folders, query, tables):
    assert_rows_equal(
        results[request.node].result(),
        query_duckdb(folders[tables], SQL_REFERENCES[query]),
    )


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("query", BRUTE_FORCE_REFERENCES)
def test_matches_brute_force_reference(request, results, folders, query, tables):
    assert_rows_equal(
        results[request.node].result(), BRUTE_FORCE_REFERENCES[query](folders[tables])
    )


def test_reference_results_are_non_empty_on_synthetic_data(odd_dir):
    assert [
        query for query, sql in SQL_REFERENCES.items() if not query_duckdb(odd_dir, sql)
    ] == []
    assert [
        query
        for query, reference in BRUTE_FORCE_REFERENCES.items()
        if not any(reference(odd_dir))
    ] == []
