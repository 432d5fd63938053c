from random import Random

import pytest

import corpus_pipeline
from playledger.llm.__main__ import main
from playledger.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from playledger.sources.store import Store
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_prose,
    make_sentence,
    table,
    make_long_text,
    with_conflicting_columns,
)
from tests.support.files import write_tables

JUNK, COPY, PADDED, NEAR_COPY, LEAK, REMNANT = range(100, 106)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def texts():
    """Build labelled high- and low-quality texts, followed by a synthetic case for each stage."""
    rng = Random(9)
    base_texts = [make_prose(rng, rng.randint(1, 20)) for _ in range(100)]
    base_texts = [
        text if i % 5 else text.replace(" ", " | ") for i, text in enumerate(base_texts)
    ]
    base_texts[1:4] = (make_prose(rng, 8) for _ in range(3))
    base_texts[6] = make_prose(rng, 40)
    near_duplicate = base_texts[3].replace(".\n", ";\n") + " Holm."
    return [
        *base_texts,
        base_texts[4].replace(" ", " | "),
        base_texts[1],
        f"{make_prose(rng)}\n{base_texts[2]}",
        near_duplicate,
        make_prose(rng),
        f"{base_texts[6]}\n{make_prose(rng, 3)}",
    ]


@pytest.fixture(scope="module")
def data_dir(texts, tmp_path_factory):
    tables = {
        DOCUMENTS: [
            {"doc_id": doc_id, "text": text, "n_chars": len(text)}
            for doc_id, text in enumerate(texts)
        ],
        LABELS: [
            {"doc_id": doc_id, "quality": int(doc_id % 5 > 0)} for doc_id in range(100)
        ],
        BENCHMARK: [{"item_id": 1, "text": texts[LEAK][:200]}],
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), tables)


def test_stages_drop_expected_documents_and_rerun_reuses_outputs(
    spark, texts, data_dir, tmp_path
):
    pieces_df = corpus_pipeline.run_into(spark, data_dir, str(tmp_path))
    stores = {name: Store(spark, str(tmp_path / name)) for name in STAGES}
    remaining_ids = set(range(len(texts)))
    dropped_by_stage = {}
    for name, store in stores.items():
        output_ids = {row.doc_id for row in store.latest().read("rows").collect()}
        dropped_by_stage[name], remaining_ids = remaining_ids - output_ids, output_ids
    low_quality_ids = {*range(0, 100, 5), JUNK}
    assert list(dropped_by_stage.values()) == [
        low_quality_ids,
        {COPY},
        {NEAR_COPY, REMNANT},
        {LEAK},
        set(),
    ]

    cleaned_df = stores["decontamination"].latest().read("rows")
    [padded] = cleaned_df.where(f"doc_id = {PADDED}").collect()
    assert cleaned_df.dtypes == DOCUMENTS.load(spark, data_dir).dtypes
    assert f"{padded.text}\n{texts[2]}" == texts[PADDED] and padded.n_chars == len(
        padded.text
    )

    assert (
        corpus_pipeline.run_into(spark, data_dir, str(tmp_path)).count()
        == pieces_df.count()
    )
    assert {store.n_versions() for store in stores.values()} == {1}


def test_changed_input_does_not_return_stale_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    for folder, text in (
        ("a", "first"),
        ("b", "second"),
        ("a", "third, in the first folder"),
    ):
        tables = {DOCUMENTS: [{"doc_id": 1, "text": text}], LABELS: [], BENCHMARK: []}
        data_dir = write_tables(tmp_path / folder, tables)
        assert (
            corpus_pipeline.run_into(spark, data_dir, str(tmp_path / "out"))
            .first()
            .text
            == text
        )


@pytest.mark.parametrize(
    ("name", "n_repeated", "n_blank"),
    [
        ("quality", 2, 0),
        ("line_dedup", 1, 4),
        ("near_duplicates", 1, 1),
        ("decontamination", 2, 4),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, dice, data_dir, name, n_repeated, n_blank
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_long_text(dice)]),
        (None, make_prose(dice)),
        *[(-1, make_prose(dice))] * 2,
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "score", "features", "n_removed", "class_id", "contaminated"
    )
    result_df = STAGES[name](spark, docs_df, data_dir)
    result_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and {row[2:] for row in result_rows} == {
        docs_df.first()[2:]
    }
    assert [
        sum(row.doc_id == doc_id for row in result_rows) for doc_id in (None, -1)
    ] == [1, n_repeated]
    assert sum(not row.text for row in result_rows) == n_blank


def test_packing_stage_handles_edge_case_rows(spark, dice, data_dir, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_sentence(dice, 5000)]),
        (None, "no id"),
        (-1, "a"),
        (-1, "a"),
    ]
    pieces = STAGES["packing"](
        spark, with_conflicting_columns(table(spark, rows), "length"), data_dir
    ).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(text)) + 1 for _, text in rows
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, {DOCUMENTS: [], LABELS: [], BENCHMARK: []})
    ).isEmpty()


def test_cli_publishes_single_query(spark, data_dir, tmp_path, capsys):
    main(["contamination", data_dir, "--output", str(tmp_path)])
    report_df = spark.read.parquet(f"{capsys.readouterr().out.strip()}/report")
    assert [row.doc_id for row in report_df.where("contaminated").collect()] == [LEAK]
