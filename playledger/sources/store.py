"""Versioned job outputs with atomic commits.

A run, load or micro-batch writes its tables to a new folder and then creates an empty
commit marker. Readers only see committed versions, so partial writes are never visible,
retries never duplicate rows, and nothing has to be deleted or renamed::

    <root>/00000003_<label>_<token>/<table>/              plain Parquet or text
    <root>/_published/00000003/00000003_<label>_<token>   commit marker
    <root>/_labelled/<label>/00000003_<label>_<token>     index from label to commit marker

Looking up the latest versions or a label therefore never lists earlier versions.
A store supports only one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.constants import empty_table
from playledger.sources import filesystem
from playledger.sources.scratch import write_and_read_back

_MARKERS, _LABELS = "_published", "_labelled"
_LABEL = re.compile(r"[A-Za-z0-9][A-Za-z0-9.-]*")
_DEFAULT_LABEL = "run"


@dataclass(frozen=True)
class Version:
    """The tables written by one run, load or micro-batch."""

    spark: SparkSession
    folder: str
    number: int
    label: str

    @property
    def name(self) -> str:
        """This version's folder name, unique to each write attempt."""
        return self.folder.rpartition("/")[2]

    def path(self, table: str) -> str:
        """Return the path of a table in this version."""
        return filesystem.join(self.folder, table)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table to this version and read it back."""
        return write_and_read_back(df, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read one of this version's Parquet tables."""
        return self.spark.read.parquet(self.path(table))

    def write_note(self, name: str = "note", /, **metadata: Any) -> None:
        """Write a JSON metadata file for this version."""
        filesystem.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(metadata)
        )

    def read_note(self, name: str = "note") -> dict[str, Any]:
        """Read the metadata written by `write_note`."""
        return json.loads(filesystem.read_text(self.spark, self.path(f"{name}.json")))


@dataclass(frozen=True)
class Store:
    """A job's versioned output folder."""

    spark: SparkSession
    root: str

    def _version(self, name: str) -> Version:
        number, label, _ = name.split("_")
        return Version(self.spark, filesystem.join(self.root, name), int(number), label)

    def _listed(self, *folders: str) -> list[Version]:
        pattern = filesystem.join(
            filesystem.escape_glob(self.root), *folders, "[0-9]*_*_*"
        )
        return [
            self._version(name)
            for name in filesystem.matching_names(self.spark, pattern)
        ]

    def numbered(self, number: int) -> Version | None:
        """Return the published version with this number, if any. Numbers are consecutive from 1."""
        return next(iter(self._listed(_MARKERS, f"{number:08d}")), None)

    def n_versions(self) -> int:
        """Count the published versions using exponential search."""
        upper_bound = next(2**power for power in count() if not self.numbered(2**power))
        numbers = range(upper_bound)
        lower_bound = upper_bound // 2 + 1
        return (
            bisect_left(numbers, True, lower_bound, key=lambda n: not self.numbered(n))
            - 1
        )

    def versions(self) -> list[Version]:
        """List all published versions, oldest first."""
        return self._listed(_MARKERS, "*")

    def holds(self, label: str) -> bool:
        """Return whether the load or micro-batch with this label has been published."""
        attempts = self._listed(_LABELS, _validate_label(label))
        return any(self.numbered(attempt.number) == attempt for attempt in attempts)

    def newest(self) -> Version | None:
        """Return the latest published version, or None if the store is empty."""
        return self.numbered(self.n_versions())

    def latest(self) -> Version:
        """Return the latest version or raise. For full-refresh jobs, it supersedes earlier ones."""
        if not (version := self.newest()):
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    def appended(self, table: str, schema: str) -> DataFrame:
        """Read an append-only table across all versions; empty until the first is published."""
        paths = [version.path(table) for version in self.versions()]
        return read_all(self.spark, paths, schema)

    @contextmanager
    def publish(self, label: str = _DEFAULT_LABEL) -> Iterator[Version]:
        """Open a new version, and publish it if the ``with`` block exits without an error."""
        number = f"{self.n_versions() + 1:08d}"
        name = f"{number}_{_validate_label(label)}_{uuid.uuid4().hex[:12]}"
        yield self._version(name)
        if label != _DEFAULT_LABEL:
            filesystem.write_text(
                self.spark, filesystem.join(self.root, _LABELS, label, name), ""
            )
        filesystem.make_empty_file(
            self.spark, filesystem.join(self.root, _MARKERS, number, name)
        )


def read_all(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read zero or more Parquet tables into a single DataFrame."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def schema_of(df: DataFrame) -> str:
    """Return a DataFrame's schema as the nullable DDL string that stores expect."""
    return df.schema.toNullable().toDDL()


def _validate_label(label: str) -> str:
    if not _LABEL.fullmatch(label):
        raise ValueError(
            f"a label may hold only letters, digits, dots and hyphens: {label!r}"
        )
    return label
