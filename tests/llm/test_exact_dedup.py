from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from playledger.llm import exact_dedup, queries, sql
from playledger.llm.corpus import DOCUMENTS
from playledger.llm.cuckoo import CuckooFilter
from playledger.llm.exact_dedup import DigestIndex, find_exact_duplicates
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    table,
    make_long_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, query_duckdb
from tests.support.files import write_tables


def digests(start, end):
    return [sha256(b"%d" % n).digest() for n in range(start, end)]


def test_cuckoo_filter_resizes_and_deletes_with_few_false_positives():
    cuckoo_filter, inserted = CuckooFilter(), []
    for digest in digests(0, 7000):
        inserted.append(digest)
        cuckoo_filter = (
            cuckoo_filter
            if cuckoo_filter.add(digest)
            else cuckoo_filter.regrown(inserted)
        )
    assert len(bytes(cuckoo_filter)) <= 5 * len(inserted)
    assert sum(digest in cuckoo_filter for digest in digests(7000, 57_000)) < 20

    for digest in inserted[::2]:
        cuckoo_filter.remove(digest)
    reloaded = CuckooFilter(bytes(cuckoo_filter))
    assert all(digest in reloaded for digest in inserted[1::2])
    assert sum(digest in reloaded for digest in inserted[::2]) < 5


def test_index_tracks_inserts_and_deletes(spark, tmp_path):
    def to_df(values):
        return table(spark, zip(values), "digest binary")

    # These digests share candidate buckets and a fingerprint, so the filter cannot distinguish them.
    colliding = [bytes(31) + bytes([last_byte]) for last_byte in range(4)]
    first_batch = [*digests(0, 50), *digests(0, 10), *colliding[:3]]
    second_batch = digests(40, 2000)
    deleted = [*digests(5, 45), *digests(5000, 5005), colliding[0]]
    lookup_keys = [*digests(0, 3000), *colliding]

    index = DigestIndex.empty(spark, bucket_digests=200).insert(to_df(first_batch))
    index.save(str(tmp_path / "index"))
    updated = (
        DigestIndex.load(spark, str(tmp_path / "index"))
        .insert(to_df(second_batch))
        .delete(to_df(deleted))
    )

    assert updated.n_buckets > index.n_buckets
    assert dict(index.counts().collect()) == Counter(first_batch)
    expected = Counter(first_batch) + Counter(second_batch) - Counter(deleted)
    assert (
        dict(updated.counts().collect())
        == dict(updated.lookup(to_df(lookup_keys)).collect())
        == expected
    )


def test_index_ignores_null_digests(spark):
    [digest] = digests(0, 1)
    df = table(spark, [(None,), (digest,), (None,)], "digest binary")
    index = DigestIndex.empty(spark).insert(df).delete(df.where("digest IS NULL"))
    assert index.counts().collect() == index.lookup(df).collect() == [(digest, 1)]


def test_resolves_digest_collisions_by_content(spark, monkeypatch):
    colliding = F.lit(bytes(32))
    monkeypatch.setattr(
        exact_dedup, "with_digest", lambda docs: docs.withColumn("digest", colliding)
    )
    result = find_exact_duplicates(
        table(spark, [(1, "same"), (2, "other"), (3, "SAME")])
    )
    assert dict(result.select("doc_id", "keep_id").collect()) == {1: 3, 2: 2, 3: 3}


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, "A"), (3, None), (4, "")]
    result = find_exact_duplicates(
        with_conflicting_columns(table(spark, rows), "digest", "keep_id", "content")
    )
    assert result.drop("digest").sort("doc_id").collect() == [
        (None, None, 1, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
    ]
    assert find_exact_duplicates(table(spark, [])).isEmpty()


def test_query_matches_sql_on_skewed_duplicates(spark, dice, tmp_path, small_slices):
    long_text = make_long_text(dice)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text.upper(), long_text + " "]
    texts += [
        "Hot copy" if n % 3 == 0 else f"text {dice.randrange(700)}" for n in range(1500)
    ]
    rows = [{"doc_id": -n, "text": text} for n, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, {DOCUMENTS: rows})
    assert_rows_equal(
        queries.exact_duplicates(spark, data_dir),
        query_duckdb(data_dir, sql.EXACT_DUPLICATES),
    )


def test_query_matches_sql(spark, medium):
    assert_rows_equal(
        queries.exact_duplicates(spark, medium),
        query_duckdb(medium, sql.EXACT_DUPLICATES),
    )
