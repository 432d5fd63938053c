import re

from playledger.llm import queries, sql
from playledger.llm.corpus import DOCUMENTS
from playledger.llm.line_dedup import remove_repeated_lines
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_sentence,
    table,
    make_long_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, query_duckdb
from tests.support.files import write_tables


def test_removes_duplicate_three_line_windows(spark):
    cases = [
        ("a\nb\nc\nd", "a\nb\nc\nd", 0),
        ("x\na\nb\nc\nd\ny\n", "x\ny\n", 4),
        ("a\nb\nz\nc\nd", "a\nb\nz\nc\nd", 0),
        ("\n  a\r\n\nb\n c\n\nend", "\n\nend", 4),
        ("b\nc\nd", "", 3),
        ("p\nq\nr\n-\np\nq\nr", "p\nq\nr\n-", 3),
        ("A\nb\nc", "A\nb\nc", 0),
        ("ab\n\nc\nd", "ab\n\nc\nd", 0),
        (None, None, 0),
    ]
    deduped_df = remove_repeated_lines(
        table(spark, enumerate(text for text, *_ in cases))
    ).sort("doc_id")
    assert deduped_df.select("text", "n_removed").collect() == [
        case[1:] for case in cases
    ]


def test_removes_long_duplicate_passages_of_one_or_two_lines(spark, dice, tmp_path):
    over_limit, at_limit, left, right, short_right = (
        make_sentence(dice, n) for n in (51, 50, 25, 26, 25)
    )
    cases = [
        (over_limit, over_limit, 0),
        (over_limit, "", 1),
        (f"x\n {over_limit}\r\ny", "x\ny", 1),
        (f"{left}\n{right}", f"{left}\n{right}", 0),
        (f"{left}\n\n{right}\nz", "z", 3),
        (f"{right}\n{left}", f"{right}\n{left}", 0),
        *[(at_limit, at_limit, 0)] * 2,
        *[(f"{left}\n{short_right}", f"{left}\n{short_right}", 0)] * 2,
        *[(left.replace(" ", " \t "), left.replace(" ", " \t "), 0)] * 2,
        (f"top\nx\n{over_limit}\ny\nmiddle\n{over_limit}\nend", "top\nmiddle\nend", 4),
        (f"{at_limit} more\n{at_limit} more", f"{at_limit} more", 1),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, (text, *_) in enumerate(cases)]
    data_dir = write_tables(tmp_path, {DOCUMENTS: rows})
    deduped_df = queries.texts_without_repeats(spark, data_dir)
    assert deduped_df.sort("doc_id").select("text", "n_removed").collect() == [
        case[1:] for case in cases
    ]
    assert_rows_equal(deduped_df, query_duckdb(data_dir, sql.TEXTS_WITHOUT_REPEATS))


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, "a\nb\nc"),
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc"),
        (2, None),
    ]
    deduped_df = remove_repeated_lines(
        with_conflicting_columns(table(spark, rows), "n_lines", "kept", "firsts")
    )
    assert deduped_df.sort("doc_id").select(
        "doc_id", "text", "n_lines", "lines", "kept"
    ).collect() == [
        *[(None, "a\nb\nc", 3, "extra", "extra")] * 2,
        (1, "a\nb\nc", 3, "extra", "extra"),
        (2, "", 3, "extra", "extra"),
    ]
    assert remove_repeated_lines(table(spark, [])).isEmpty()


def test_query_matches_sql_on_skewed_passages(spark, dice, tmp_path):
    def make_lines(n_lines):
        return "\n".join(
            dice.choices(["a", "b", " b", "c", "d", "é", "", "\t"], k=n_lines)
        )

    long_text = make_long_text(dice)
    texts = [*EDGE_CASE_TEXTS, long_text, f"new\n{long_text}", "same\n" * 5000]
    texts += [
        make_lines(dice.randrange(9)) + "\nhot\nshared\npassage" * (i % 3 == 0)
        for i in range(600)
    ]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(dice.sample(range(-900, 900), len(texts)), texts)
    ]
    data_dir = write_tables(tmp_path, {DOCUMENTS: rows})
    assert_rows_equal(
        queries.texts_without_repeats(spark, data_dir),
        query_duckdb(data_dir, sql.TEXTS_WITHOUT_REPEATS),
    )


def test_query_matches_sql_and_runs_entirely_in_jvm(spark, medium, capsys):
    deduped_df = queries.texts_without_repeats(spark, medium)
    assert_rows_equal(deduped_df, query_duckdb(medium, sql.TEXTS_WITHOUT_REPEATS))
    deduped_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
