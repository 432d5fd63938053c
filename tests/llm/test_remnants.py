from playledger.llm.near_duplicates import drop_near_duplicates
from tests.llm.made_up import make_prose, make_sentence, table, with_conflicting_columns


def test_drops_trimmed_near_duplicate_when_original_is_retained(spark, dice):
    original = make_prose(dice, 40)
    dropped_original = make_prose(dice, 40)
    sentences = [make_sentence(dice) for _ in range(6)]
    rows = [
        (1, original, original[: len(original) // 2]),
        (2, f"{original}\n{sentences[0]}", sentences[0]),
        (3, f"{original}\n{sentences[1]}", f"{original}\n{sentences[1]}"),
        (4, f"{original[:200]}\n{sentences[2]}", sentences[2]),
        (5, f"{dropped_original}\n{sentences[3]}", sentences[3]),
        (6, None, None),
        (None, f"{original}\n{sentences[4]}", sentences[4]),
    ]
    raw_df = table(
        spark, [(0, dropped_original), *(row[:2] for row in rows), rows[1][:2]]
    )
    docs_df = with_conflicting_columns(
        table(spark, [*(row[::2] for row in rows), (7, sentences[5])]), "owner"
    )

    deduped_df = drop_near_duplicates(docs_df, uncut=raw_df)

    assert deduped_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in deduped_df.sort("doc_id").collect()] == [
        None,
        1,
        4,
        5,
        6,
        7,
    ]
    assert drop_near_duplicates(table(spark, []), uncut=raw_df).isEmpty()
