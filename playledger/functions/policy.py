"""String validation policies: minimum length, required character classes and allowed characters."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_RULE = "null"

# Regex character classes required in a password, without the enclosing brackets. Any Unicode
# decimal digit counts; Tangsa, Kawi and Nag Mundari are newer than Java 17's Unicode tables.
PASSWORD_CLASSES = {
    "lower": "a-z",
    "upper": "A-Z",
    "digit": r"\p{Nd}\x{16AC0}-\x{16AC9}\x{11F50}-\x{11F59}\x{1E4F0}-\x{1E4F9}",
    "special": "!#$%&*?@",
}


def strip_trailing_newline(candidate: Column) -> Column:
    """Remove a single trailing line feed, if present."""
    stripped = F.left(candidate, F.length(candidate) - 1)
    return F.when(candidate.endswith("\n"), stripped).otherwise(candidate)


@dataclass(frozen=True)
class ValidationPolicy:
    """Validation rules for a string. Each rule scans the text once, without backtracking."""

    min_length: int = 8
    classes: Mapping[str, str] = field(default_factory=PASSWORD_CLASSES.copy)
    closed_alphabet: bool = True

    @property
    def rule_names(self) -> list[str]:
        """All rule names that `violations` can report."""
        return [
            "length",
            *self.classes,
            *(["alphabet"] * self.closed_alphabet),
            NULL_RULE,
        ]

    def rules(self, candidate: Column) -> dict[str, Column]:
        """Return each rule's pass condition for a non-null candidate, in reporting order."""
        text = strip_trailing_newline(candidate)
        checks = {"length": F.length(text) >= self.min_length}
        checks |= {
            name: text.rlike(f"[{char_class}]")
            for name, char_class in self.classes.items()
        }
        if self.closed_alphabet:
            checks["alphabet"] = ~text.rlike(f"[^{''.join(self.classes.values())}]")
        return checks

    def accepts(self, candidate: Column) -> Column:
        """Check whether a candidate passes every rule. The result is never null."""
        return reduce(and_, self.rules(candidate).values(), candidate.isNotNull())

    def violations(self, candidate: Column) -> Column:
        """Return the failed rule names, comma-separated. A null fails only the ``null`` rule."""
        failed_rules = (
            F.when(~check, name) for name, check in self.rules(candidate).items()
        )
        return F.concat_ws(",", *failed_rules, F.when(candidate.isNull(), NULL_RULE))


PASSWORD_POLICY = ValidationPolicy()
