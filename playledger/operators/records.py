"""Row-level operators for labeling, enrichment, formatting, deduplication and upserts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.hashing import DEFAULT_SEED, seeded_hash
from playledger.functions.text import RULE_WIDTH, fill_template, rule_line
from playledger.plans.skew import skew_join

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def assign_uniform(
    rows: DataFrame, id_column: str, labels: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a uniformly distributed ``arm`` and its ``label``, determined only by the seed and id."""
    arm = (seeded_hash(F.col(id_column), seed) % len(labels)).cast("int")
    return rows.withColumn("arm", arm).withColumn(
        "label", F.get(F.lit(list(labels)), "arm")
    )


def lookup_default(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    defaults: Mapping[str, object],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join a lookup table with unique keys, using ``defaults`` for unmatched or null values.

    Uses a broadcast join if the lookup is within the row and byte limits, else a shuffle join.
    """
    size_aggs = F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    n_rows, n_bytes = lookup.limit(max_broadcast_rows + 1).agg(*size_aggs).first()
    if n_rows <= max_broadcast_rows and (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        joined = rows.join(F.broadcast(lookup), list(on), "left")
    else:
        joined = skew_join(rows, lookup, on)
    return joined.withColumns(
        {c: F.coalesce(c, F.lit(value)) for c, value in defaults.items()}
    )


def format_records(
    rows: DataFrame, template: str, columns: Sequence[str], rule_width: int = RULE_WIDTH
) -> DataFrame:
    """Add ``rendered``: the ``%s`` template filled with ``columns``, then a separator line."""
    record = fill_template(template, *map(F.col, columns))
    return rows.withColumn("rendered", F.concat_ws("\n", record, rule_line(rule_width)))


def _pick_per_key(
    agg_fn, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in keys]
    deduped = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*value_columns), F.struct(*order)).alias("_row")
    )
    return deduped.select(*keys, "_row.*").select(*rows.columns)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Map-side aggregation makes this safe for skewed keys."""
    return _pick_per_key(F.min_by, rows, keys, order)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Map-side aggregation makes this safe for skewed keys."""
    return _pick_per_key(F.max_by, rows, keys, order)


def upsert(
    base: DataFrame, updates: DataFrame, on: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``base``, keeping the latest update per key according to ``order``.

    Nulls in an update overwrite existing values. Uses a single aggregation and no join.
    """
    flagged_updates = updates.select(
        *dict.fromkeys([*base.columns, *order]), F.lit(True).alias("_written")
    )
    versions = base.unionByName(flagged_updates, allowMissingColumns=True)
    return last_per_key(versions, on, ["_written", *order]).select(*base.columns)
