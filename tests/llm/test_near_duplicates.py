from itertools import combinations

import numpy as np
import pytest

from playledger.llm import queries, sql
from playledger.llm.forest import DEPTH, LSHForest
from playledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from playledger.llm.shingles import minhash_signatures
from playledger.sources.scratch import materialize
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_prose,
    table,
    make_long_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_rows_equal, query_duckdb
from tests.support.event_log import collect_shuffle_metrics


def numbered(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def make_near_duplicates(dice, n_copies, max_edits, start=0):
    """Yield distinct variants of a 150-word text, each with up to ``max_edits`` words replaced."""
    for copy_id in range(n_copies):
        tokens = numbered(start, start + 150).split()
        for position in dice.sample(range(150), dice.randint(1, max_edits)):
            tokens[position] = f"edit{copy_id}"
        yield " ".join(tokens)


def make_template_pages(n_pages):
    """Build pages with 170 shared and 25 unique words (pairwise Jaccard similarity 0.77)."""
    starts = range(10_000, 10_000 + 25 * n_pages, 25)
    return [f"{numbered(5000, 5170)} {numbered(start, start + 25)}" for start in starts]


def brute_force_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        tokens = words(text)
        shingles[doc_id] = {
            tokens[i : i + 5] or text or "" for i in range(max(len(tokens) - 4, 1))
        }
    cluster_ids, n_links, n_copies = (
        {key: key for key in shingles},
        *(dict.fromkeys(shingles, 0) for _ in range(2)),
    )
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if 5 * n_shared >= 4 * (len(shingles[a]) + len(shingles[b]) - n_shared):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                key: min_id if old_id == max_id else old_id
                for key, old_id in cluster_ids.items()
            }
            for key in (a, b):
                n_links[key] += 1
                n_copies[key] += shingles[a] == shingles[b]
    return sorted(
        (key, cluster_ids[key], n_links[key], n_copies[key]) for key in shingles
    )


@pytest.mark.parametrize("block_sets", [1024, 12], ids=["whole groups", "split groups"])
def test_links_and_clusters_match_brute_force(spark, dice, block_sets):
    def replace_words(text, n_edits):
        tokens = text.split()
        for _ in range(n_edits):
            tokens[dice.randrange(len(tokens))] = f"edit{dice.randrange(3)}"
        return " ".join(tokens)

    base_text = make_prose(dice, 12)
    long_text = make_long_text(dice)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 50),
        *(make_prose(dice) for _ in range(60)),
    ]
    texts += [replace_words(base_text, dice.randrange(4)) for _ in range(120)]
    texts += [numbered(start, start + 60) for start in range(0, 200, 5)]
    texts += [f"{numbered(900, 960)} {make_prose(dice, 2)}" for _ in range(60)]
    texts += [numbered(500, end) for end in (508, 509, 543, 544, 554)]
    rows = list(zip(dice.sample(range(-999, 999), len(texts)), texts))
    docs_df = with_conflicting_columns(table(spark, rows), "class_id", "digest", "size")
    clusters_df = find_near_duplicates(
        docs_df, LSHForest(crowd=8), block_sets=block_sets
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(rows)


@pytest.fixture
def large_groups(dice):
    """Build several large groups of similar documents.

    Includes a dense cluster with outliers and exact duplicates, an overlapping cluster,
    a sparse cluster and templated pages.
    """
    texts = [
        *make_near_duplicates(dice, 70, 1),
        *make_near_duplicates(dice, 50, 4),
        *make_near_duplicates(dice, 60, 1, 9),
    ]
    texts += [*texts[:15], *texts[:5], *make_near_duplicates(dice, 90, 3, 1000)]
    texts += [
        *make_template_pages(80),
        f"{make_template_pages(1)[0]} more",
        numbered(5008, 5170),
    ]
    return list(zip(dice.sample(range(-999, 999), len(texts)), texts))


def test_links_within_and_outside_cliques_are_counted_once(spark, large_groups):
    clusters_df = find_near_duplicates(table(spark, large_groups), block_sets=12)
    assert sorted(clusters_df.collect()) == brute_force_clusters(large_groups)


@pytest.mark.parametrize(
    "block_sets", [12, 48], ids=["neighbours_first", "all_at_once"]
)
def test_dedup_keeps_one_document_per_cluster_in_large_groups(
    spark, large_groups, block_sets
):
    deduped_df = drop_near_duplicates(
        table(spark, large_groups), block_sets=block_sets
    ).select("doc_id")
    expected = {
        (cluster_id,) for _, cluster_id, *_ in brute_force_clusters(large_groups)
    }
    assert sorted(deduped_df.collect()) == sorted(expected)


def test_shuffle_scales_linearly_with_dense_cluster_size(spark, dice, tmp_path):
    def count_shuffled_rows(n_copies):
        def run_join():
            clusters_df = find_near_duplicates(docs_df, block_sets=12).select(
                "class_id", "n_links"
            )
            assert set(clusters_df.collect()) == {(0, n_copies - 1)}

        docs_df = table(spark, enumerate(make_near_duplicates(dice, n_copies, 1)))
        tasks = collect_shuffle_metrics(spark, tmp_path / str(n_copies), run_join)
        return sum(task.rows_written for task in tasks)

    assert count_shuffled_rows(400) < 5 * count_shuffled_rows(100)


def test_shuffle_scales_linearly_with_template_page_count(spark, tmp_path):
    def count_shuffled_rows(n_pages):
        def run_join():
            assert (
                find_near_duplicates(docs_df, block_sets=12)
                .where("n_links > 0")
                .isEmpty()
            )

        docs_df = table(spark, enumerate(make_template_pages(n_pages)))
        tasks = collect_shuffle_metrics(spark, tmp_path / str(n_pages), run_join)
        return sum(task.rows_written for task in tasks)

    assert count_shuffled_rows(1200) < 5 * count_shuffled_rows(300)


def test_meets_target_recall_at_similarity_threshold():
    rng = np.random.default_rng(2)
    forest = LSHForest(recall=0.99, n_trees=16)
    supersets = [
        rng.integers(2**63, size=5 * rng.integers(1, 40)).view(np.uint64)
        for _ in range(3000)
    ]
    subsets = [shingles[len(shingles) // 5 :] for shingles in supersets]
    matches = minhash_signatures(supersets, forest.n_labels) == minhash_signatures(
        subsets, forest.n_labels
    )
    prefix_matches = matches.reshape(-1, forest.n_trees, DEPTH)[
        :, :, : forest.required_depth()
    ]
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches.sum(axis=1).min() >= forest.least_agreement()
    assert prefix_matches.all(axis=2).any(axis=1).mean() >= 0.985


def test_prefixes_shorten_for_higher_recall_and_sparse_buckets(spark):
    assert [LSHForest(recall=r).required_depth() for r in (0.99, 0.999, 0.9999)] == [
        8,
        7,
        6,
    ]
    assert LSHForest(threshold=0.6).required_depth() == 3
    with pytest.raises(ValueError, match="recall"):
        LSHForest(threshold=0.1)

    signatures = [
        b"aaaaa000",
        b"aaaaa111",
        b"bbbbb000",
        b"bbbbb011",
        b"bbbbb222",
        *[b"cccccccc"] * 3,
    ]
    signatures_df = table(
        spark, enumerate(signatures), "set_id bigint, signature binary"
    )
    buckets_df = LSHForest(recall=0.2, n_trees=1, crowd=2).settle(
        signatures_df, materialize
    )
    assert dict(buckets_df.select("set_id", "least").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
        5: 5,
        6: 5,
        7: 5,
    }


def test_handles_null_ids_and_duplicate_rows(spark):
    docs_df = table(
        spark,
        [(None, "a b"), (2, "a b"), (2, "a b"), (1, "A, b!"), (3, "other"), (3, None)],
    )
    clusters_df = find_near_duplicates(docs_df).sort("doc_id")
    assert clusters_df.collect() == [
        (None, None, 0, 0),
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 3, 0, 0),
    ]
    deduped_df = drop_near_duplicates(docs_df).sort("doc_id")
    assert deduped_df.collect() == [(None, "a b"), (1, "A, b!"), (3, "other")]


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()


def test_query_matches_sql(spark, medium):
    assert_rows_equal(
        queries.near_duplicate_classes(spark, medium),
        query_duckdb(medium, sql.NEAR_DUPLICATE_CLASSES),
    )
