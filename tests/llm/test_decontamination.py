from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import queries
from playledger.llm.corpus import BENCHMARK, DOCUMENTS
from playledger.llm.decontamination import find_contamination
from playledger.llm.window_matcher import WindowMatcher
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_sentence,
    table,
    make_long_text,
    with_conflicting_columns,
    word_matches,
    words,
)
from tests.support.compare import assert_rows_equal
from tests.support.files import read_rows

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_scan(text, items, width=13):
    """Return the text's word count, matched word positions and matching benchmark item IDs."""
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        size = min(width, len(item := words(item)))
        windows = {item[pos : pos + size] for pos in range(len(item) - size + 1)} - {()}
        for pos in range(len(doc_words)):
            if doc_words[pos : pos + size] in windows:
                hit_positions.update(range(pos, pos + size))
                item_ids.add(item_id)
    return len(doc_words), hit_positions, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("max_bytes", [10**6, 300], ids=["one automaton", "several"])
def test_hits_match_brute_force_on_edge_cases(spark, dice, max_bytes):
    long_item = make_sentence(dice, 30, "south")
    other_item = make_sentence(dice, 14, "east")
    items = [
        (2, long_item),
        (2, long_item),
        (10, long_item),
        (3, other_item),
        (4, "One two"),
        (5, "two two"),
    ]
    items += [(None, "smile"), (6, None), (7, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        long_item,
        f"é\U0001f600 {long_item.replace(' ', ' -- ')} {other_item} end",
        "two " * 5,
    ]
    texts += [
        " ".join(long_item.split()[:12]),
        "someone two",
        f"{make_long_text(dice)}\n{other_item}",
    ]
    texts += ["one two" + " x" * 38, "one two" + " x" * 39]
    rows = [*enumerate(texts), (None, long_item), (1, other_item), (1, other_item)]
    docs = with_conflicting_columns(
        table(spark, rows), "n_words", "passages", "item_id", "Contaminated"
    )

    result = find_contamination(
        docs, table(spark, items, ITEM_SCHEMA), max_automaton_bytes=max_bytes
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        n_words, hit_positions, item_ids = brute_force_scan(row.text, items)
        assert (row.n_words, row.n_hit, row.item_ids, row.key) == (
            n_words,
            len(hit_positions),
            item_ids,
            "extra",
        )
        assert row.contaminated == (0 < n_words <= 20 * len(hit_positions))
        matches = word_matches(row.text)
        starts = [
            matches[pos].start()
            for pos in sorted(hit_positions)
            if pos - 1 not in hit_positions
        ]
        ends = [
            matches[pos].end()
            for pos in sorted(hit_positions)
            if pos + 1 not in hit_positions
        ]
        assert [(passage.start, passage.end) for passage in row.passages] == list(
            zip(starts, ends)
        )


def assert_scan_matches_brute_force(texts, items, width):
    ids = [str(item_id) for item_id, _ in items]
    item_texts = [text.encode() for _, text in items]
    columns = {
        "item_id": pa.array(ids, pa.string()),
        "text": pa.array(item_texts, pa.binary()),
    }
    result = WindowMatcher(pa.table(columns), width).scan(
        [text.encode() for text in texts]
    )
    for text, n_words, passages, item_ids in zip(texts, *result, strict=True):
        hit_positions = {
            pos for *_, start, end in passages for pos in range(start, end)
        }
        assert (n_words, hit_positions, item_ids) == brute_force_scan(
            text, items, width
        )


SMALL_VOCAB_TEXTS = st.lists(
    st.lists(st.sampled_from("abÉ"), max_size=20).map(" ".join)
)


@settings(max_examples=400, deadline=None, database=None)
@given(SMALL_VOCAB_TEXTS, SMALL_VOCAB_TEXTS, st.integers(1, 8))
def test_scan_matches_brute_force_for_any_window_width(texts, items, width):
    assert_scan_matches_brute_force(texts, list(enumerate(items)), width)


def test_finds_every_window_and_resolves_symbol_collisions():
    item = [f"w{n}" for n in range(300)]
    windows = [item[pos : pos + size] for size in (12, 13) for pos in range(len(item))]
    mutated_windows = [[*item[:6], word, *item[7:13]] for word in item]
    texts = [" ".join(window) for window in windows + mutated_windows]
    assert_scan_matches_brute_force(texts, [(1, " ".join(item)), (2, "w0 w1")], 13)


def test_million_word_benchmark_uses_single_scan(spark, dice):
    items = [(item_id, make_sentence(dice, 100)) for item_id in range(10_000)]
    docs = table(spark, enumerate([items[77][1][40:], make_sentence(dice, 100)]))
    result = find_contamination(docs, table(spark, items, ITEM_SCHEMA)).sort("doc_id")
    assert (
        result._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert [row.item_ids for row in result.collect()] == [["77"], []]


def test_matches_question_and_answer_columns_independently(spark):
    benchmark = table(
        spark,
        [("q1", "Who sang?", "A wren")],
        "item_id string, question string, answer string",
    )
    docs = table(spark, enumerate(["a WREN did", "who sang", "sang a"]))
    result = find_contamination(docs, benchmark, ["question", "answer"]).sort("doc_id")
    assert [row.item_ids for row in result.collect()] == [["q1"], ["q1"], []]


def test_handles_empty_tables_and_invalid_utf8(spark):
    # The text is deliberately invalid UTF-8.
    malformed_docs = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF2062' AS string) AS text"
    )
    [row] = find_contamination(malformed_docs, table(spark, [], ITEM_SCHEMA)).collect()
    assert (row.n_words, row.contaminated) == (2, False)
    assert find_contamination(
        table(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()


def test_query_matches_brute_force(spark, small):
    items = [tuple(item.values()) for item in read_rows(small, BENCHMARK)]
    expected = []
    for doc in read_rows(small, DOCUMENTS):
        n_words, hit_positions, item_ids = brute_force_scan(doc["text"], items)
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": n_words,
                "n_hit": len(hit_positions),
                "n_items": len(item_ids),
            }
            | {"items_sha256": sha256(",".join(item_ids).encode()).hexdigest()}
            | {"contaminated": 0 < n_words <= 20 * len(hit_positions)}
        )
    assert any(row["contaminated"] for row in expected)
    assert_rows_equal(queries.contamination(spark, small).drop("passages"), expected)


def test_duplicate_documents_get_hits_from_every_automaton(spark, dice, small_slices):
    items = [(item_id, make_sentence(dice, 15)) for item_id in range(8)]
    hot_text = " ".join(text for _, text in items)
    rows = [(n, [hot_text, None, f"{items[n % 8][1]} {n}"][n % 3]) for n in range(900)]
    benchmark = table(spark, items, ITEM_SCHEMA)

    result = find_contamination(
        table(spark, rows), benchmark, max_automaton_bytes=700
    ).collect()

    assert sorted(row[:2] for row in result) == rows
    for row in result:
        n_words, hit_positions, item_ids = brute_force_scan(row.text, items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
