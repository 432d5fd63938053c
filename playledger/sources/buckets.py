"""Parquet tables hash-partitioned by key, so that a load touches only the affected buckets.

::

    <root>/<table>/load=<version name>/bucket=<number>/

Each load writes the buckets it changes to its own folder, and its `Store` version records which
folders now make up each bucket. All tables in a load are therefore updated atomically, and
readers see plain rows with no merge-on-read step.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger import settings
from playledger.functions.constants import empty_table
from playledger.operators.records import last_per_key
from playledger.plans.skew import broadcast_if_small
from playledger.sources import filesystem
from playledger.sources.scratch import Materializer
from playledger.sources.store import Store, Version

BUCKET = "bucket"

# Compaction threshold: unchanged rows skip the shuffle until their file count exceeds this.
_MAX_FILES_PER_BUCKET = 8

# By default, listing more than 32 folders launches a Spark job with one task per folder.
_PARTITION_DISCOVERY_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 128
}


def _bucket_predicate(buckets: Sequence[int]) -> str:
    return f"{BUCKET} IN ({', '.join(map(str, sorted(buckets))) or 'NULL'})"


class Load(NamedTuple):
    """A staged batch: its rows, row count, affected ``buckets`` and all rows ``stored`` in them."""

    rows: DataFrame
    n_rows: int
    buckets: list[int]
    stored: DataFrame


@dataclass(frozen=True)
class BucketedTable:
    """A table written by every version of a store and bucketed by its first key column."""

    name: str
    schema: str
    keys: Sequence[str]

    def _layout(self, store: Store, version: Version | None) -> dict[str, Any]:
        """Return ``n_buckets``, fixed by the first load, and the ``loads`` in each bucket."""
        if version is None:
            return {"n_buckets": settings.buckets(store.spark), "loads": {}}
        return version.read_note(self.name)

    def _bucket(self, layout: dict[str, Any]) -> Column:
        # Cast to string so that a key hashes the same regardless of its integer type.
        return F.pmod(F.hash(F.col(self.keys[0]).cast("string")), layout["n_buckets"])

    def _folder(self, store: Store, *load_names: str) -> str:
        return filesystem.join(
            store.root, self.name, *(f"load={name}" for name in load_names)
        )

    def _rows(
        self, store: Store, layout: dict[str, Any], predicate: str = "true"
    ) -> DataFrame:
        folders = [
            filesystem.escape_glob(
                filesystem.join(self._folder(store, load), f"{BUCKET}={bucket}")
            )
            for bucket, loads in layout["loads"].items()
            for load in loads
        ]
        if not folders:
            return empty_table(store.spark, self.schema)
        reader = store.spark.read.schema(f"{self.schema}, load string, {BUCKET} int")
        with settings.overridden(store.spark, _PARTITION_DISCOVERY_CONF):
            rows = reader.option("basePath", self._folder(store)).parquet(*folders)
        return rows.where(predicate).drop("load", BUCKET)

    def read(self, store: Store) -> DataFrame:
        """Read all published rows."""
        return self._rows(store, self._layout(store, store.newest()))

    def in_buckets(self, store: Store, buckets: Sequence[int]) -> DataFrame:
        """Read published rows in ``buckets``. Tables with the same first key share bucket IDs."""
        return self._rows(
            store, self._layout(store, store.newest()), _bucket_predicate(buckets)
        )

    def stage(self, store: Store, rows: DataFrame, materialize: Materializer) -> Load:
        """Materialize ``rows``, collecting the row count and affected buckets in the same pass.

        ``rows`` must contain the table's key columns.
        """
        observation = Observation()
        layout = self._layout(store, store.newest())
        metrics = F.count("*").alias("n_rows"), F.collect_set(
            self._bucket(layout)
        ).alias("buckets")
        rows = materialize(rows.observe(observation, *metrics))
        n_rows, buckets = observation.get.values()
        return Load(
            rows, n_rows, buckets, self._rows(store, layout, _bucket_predicate(buckets))
        )

    def _joined(self, load: Load, how: str) -> DataFrame:
        target = load.stored
        source = broadcast_if_small(load.rows.select(*self.keys), load.n_rows)
        return target.join(
            source, [target[key].eqNullSafe(source[key]) for key in self.keys], how
        )

    def matching(self, load: Load) -> DataFrame:
        """Return the stored rows whose keys appear in ``load``."""
        return self._joined(load, "left_semi")

    def replace(
        self, store: Store, version: Version, load: Load, rows: DataFrame
    ) -> None:
        """Rewrite the load's buckets, replacing the `matching` rows with ``rows``.

        Every key in ``rows`` must appear in the load. Load keys missing from ``rows`` are deleted.
        """
        unchanged_rows = self._joined(load, "left_anti")
        rows = rows.select(*load.stored.columns)
        layout = self._layout(store, store.numbered(version.number - 1))
        if len(load.stored.inputFiles()) > _MAX_FILES_PER_BUCKET * layout["n_buckets"]:
            unchanged_rows, rows = None, unchanged_rows.union(rows)
        layout["loads"] |= {str(bucket): [] for bucket in load.buckets}
        self._write(store, version, layout, rows, unchanged_rows)

    def upsert(
        self, store: Store, version: Version, load: Load, order: Sequence[str]
    ) -> None:
        """Upsert each key's latest row by ``order``. Safe for out-of-order and repeated writes."""
        candidates = self.matching(load).unionByName(load.rows)
        self.replace(store, version, load, last_per_key(candidates, self.keys, order))

    def append(self, store: Store, version: Version, rows: DataFrame) -> None:
        """Append rows without reading the existing buckets. Missing columns are set to null."""
        self._write(
            store,
            version,
            self._layout(store, store.numbered(version.number - 1)),
            rows,
        )

    def _write(
        self,
        store: Store,
        version: Version,
        layout: dict[str, Any],
        new_rows: DataFrame,
        unchanged_rows: DataFrame | None = None,
    ) -> None:
        folder = self._folder(store, version.name)
        bucket = self._bucket(layout)
        rows = new_rows.to(StructType.fromDDL(self.schema)).withColumn(BUCKET, bucket)
        rows = rows.hint("rebalance", BUCKET)
        if unchanged_rows is not None:
            rows = unchanged_rows.withColumn(BUCKET, bucket).union(rows)
        rows.write.partitionBy(BUCKET).parquet(folder)
        pattern = filesystem.join(filesystem.escape_glob(folder), f"{BUCKET}=*")
        for name in filesystem.matching_names(store.spark, pattern):
            layout["loads"].setdefault(name.partition("=")[2], []).append(version.name)
        version.write_note(self.name, **layout)
