"""Bitmask operations on sets of small non-negative integers stored in a ``bigint``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_left(mask: Column, n_bits: Column) -> Column:
    """Shift ``mask`` left by ``n_bits``."""
    return F.call_function("shiftleft", mask, n_bits.cast("int"))


def shift_right(mask: Column, n_bits: Column) -> Column:
    """Shift ``mask`` right by ``n_bits``, discarding the low bits."""
    return F.call_function("shiftright", mask, n_bits.cast("int"))


def literal_mask(value: int) -> Column:
    """Create a bitmask literal from a Python integer."""
    return F.lit(value).cast("long")


def single_bit_mask(bit_index: Column) -> Column:
    """Return a mask with only the bit at ``bit_index`` set."""
    return shift_left(literal_mask(1), bit_index)


def has_bit(mask: Column, bit_index: Column) -> Column:
    """Check whether the bit at ``bit_index`` (0 to 63) is set."""
    return mask.bitwiseAND(single_bit_mask(bit_index)) != 0


def without(mask: Column, other: Column) -> Column:
    """Clear the bits of ``mask`` that are set in ``other``."""
    return mask.bitwiseAND(F.bitwise_not(other))


def lowest_set_bit(mask: Column) -> Column:
    """Return the index of the lowest set bit. The mask must be non-zero."""
    return F.bit_count(without(mask - 1, mask))


def union(masks: Column) -> Column:
    """Combine an array of masks with bitwise OR."""
    return F.aggregate(masks, literal_mask(0), lambda acc, mask: acc.bitwiseOR(mask))
