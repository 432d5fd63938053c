"""String helpers that preserve non-ASCII characters."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE_WIDTH = 30


def ascii_lower(text: Column, remove: str = "") -> Column:
    """Lowercase A-Z in ``text`` and delete the characters in ``remove``."""
    return F.translate(text, ascii_uppercase + remove, ascii_lowercase)


def fill_template(template: str, *values: Column) -> Column:
    """Replace each ``%s`` in ``template`` with a value, verbatim. Nulls become empty strings."""
    prefix, *segments = template.split("%s")
    if len(segments) != len(values):
        raise ValueError(
            f"{template!r} has {len(segments)} places for {len(values)} values"
        )
    parts = [F.lit(prefix)]
    for value, segment in zip(values, segments):
        parts += [value.cast("string"), F.lit(segment)]
    return F.concat_ws("", *parts)


def rule_line(width: int = RULE_WIDTH) -> Column:
    """Return the separator line of hyphens that ends each transcript record."""
    return F.lit("-" * width)
