"""Execution strategies that distribute per-key work across tasks, regardless of key skew."""
