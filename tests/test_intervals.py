"""Tests that slice summaries match a sequential loop for every initial state."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.operators.folds import _breakpoint_table
from playledger.plans.balances import balance_maps

_CHANGES = st.tuples(st.integers(-45, 45), st.sampled_from([0, 1, 1, 1, 2, 5, 50]))
_TICKS = st.tuples(
    st.integers(0, 40), st.integers(1, 30), st.sampled_from([False] * 5 + [True])
)


def apply_maps(maps, state):
    total = 0
    for piecewise_map in maps:
        state, increment = piecewise_map.at(state)
        total += increment
    return state, total


@settings(deadline=None, max_examples=300)
@given(st.lists(_CHANGES, min_size=1), st.integers(0, 40), st.sampled_from([1, 10**16]))
def test_balance_maps_match_sequential_loop(changes, limit, scale):
    amounts, repeat_counts = np.array(changes).T
    maps = list(balance_maps(amounts * scale, repeat_counts, limit * scale))
    for initial_balance in range(limit + 1):
        balance, n_applied = initial_balance, 0
        for change in amounts.repeat(repeat_counts).tolist():
            if change and 0 <= balance + change <= limit:
                balance = balance + change
                n_applied = n_applied + 1
        assert apply_maps(maps, initial_balance * scale) == (balance * scale, n_applied)


def test_balance_map_size_is_at_most_linear_in_change_count():
    changes = np.random.default_rng(0).integers(-(10**6), 3 * 10**6, 20_000)
    maps = list(balance_maps(changes, np.ones_like(changes), 10**9))
    assert sum(len(piecewise_map.starts) for piecewise_map in maps) <= 3 * len(changes)


@settings(deadline=None, max_examples=300)
@given(st.lists(_TICKS, min_size=1, max_size=30), st.sampled_from([1, 10**17]))
def test_breakpoint_table_matches_sequential_loop(ticks, scale):
    amounts, limits, resets = np.array(ticks).T
    [table] = _breakpoint_table(amounts * scale, limits * scale, resets > 0)
    assert len(table.starts) <= len(ticks) + 1
    for initial_timer in range(35):
        timer, n_triggers = initial_timer, 0
        for amount, limit, is_reset in ticks:
            if (timer := 0 if is_reset else timer + amount) >= limit:
                timer, n_triggers = 0, n_triggers + 1
        assert table.at(initial_timer * scale) == (timer * scale, n_triggers)
