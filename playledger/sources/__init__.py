"""Utilities for reading inputs, publishing outputs and materializing intermediate results."""
