"""Deterministic hash-based sampling that depends only on a seed and an id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(identifier: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform hash below 2**32: the first eight hex digits of ``md5('<seed>:<id>')``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), identifier.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def is_held_out(identifier: Column, seed: int = DEFAULT_SEED) -> Column:
    """Check whether an id is in the 25% holdout set, used for testing and never for training."""
    return seeded_hash(identifier, seed) < 2**30
