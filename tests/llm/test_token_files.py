from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playledger.llm import queries, simple8b
from playledger.llm.corpus import DOCUMENTS
from playledger.llm.token_files import Shard, read_tokens, write_shard, write_tokens
from playledger.llm.tokens import TOKEN_ID_DTYPE, tokenizer_file, make_tokenize_fn
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_prose,
    table,
    make_long_text,
    with_conflicting_columns,
)
from tests.support.files import read_rows

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8)
FRAGMENTS = [*" \t\n.,!?'sSJ1é̌́ ", "'re", "<|endoftext|>", "Word"]


@settings(deadline=None, derandomize=True)
@given(RUNS)
def test_simple8b_round_trips_any_bit_width(runs):
    rng = np.random.default_rng(0)
    chunks = [rng.integers(2**bits, size=n) for bits, n in runs]
    ids = np.concatenate([*chunks, [2**32 - 1] * (len(runs) % 2)]).astype(
        TOKEN_ID_DTYPE
    )
    encoded = simple8b.encode(ids)
    assert simple8b.decode(encoded.words, encoded.escapes).tolist() == ids.tolist()
    assert encoded.blocks.sum(axis=0).tolist() == [
        len(encoded.words),
        len(encoded.escapes),
    ]


def test_simple8b_escapes_outlier_without_increasing_bit_width():
    ids = np.array([2] * 29 + [40_000], TOKEN_ID_DTYPE)
    encoded = simple8b.encode(ids)
    assert encoded.words.tolist() == [3 << 60 | 2**58 - 1]
    assert encoded.escapes.tolist() == [40_000]


def test_shard_supports_range_reads():
    ids = (
        np.random.default_rng(1)
        .zipf(1.3, 700_000)
        .clip(max=2**32 - 1)
        .astype(TOKEN_ID_DTYPE)
    )
    sink = pa.BufferOutputStream()
    assert write_shard(
        sink, enumerate(chunk.tobytes() for chunk in np.split(ids, 7))
    ) == (7, len(ids))
    content = sink.getvalue()
    shard = Shard(pa.BufferReader(content))
    for start, end in [
        (0, 1),
        (1023, 1025),
        (1024, 2048),
        (599_990, 600_010),
        (5, 5),
        (9, len(ids)),
    ]:
        assert shard.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="cut short"):
        Shard(pa.BufferReader(content[:-1]))


def test_per_word_tokenization_matches_full_text_tokenization(
    spark, vocabulary, ids_of
):
    tokenize = make_tokenize_fn(spark, vocabulary, end_id=2)

    @settings(deadline=None, derandomize=True, max_examples=500)
    @given(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
            "".join
        )
    )
    def assert_matches_reference(text):
        [(_, ids)] = tokenize([pa.record_batch({"doc_id": [1], "text": [text]})])
        assert np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() == [*ids_of(text), 2]

    assert_matches_reference()


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    text = "Two  spaces,\n\nand CASE."
    [(_, ids)] = make_tokenize_fn(spark, path, 0)(
        [pa.record_batch({"doc_id": [1], "text": [text]})]
    )
    assert np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() == [
        *Tokenizer.from_file(path).encode(text).ids,
        0,
    ]


def test_edge_case_documents_round_trip_in_order(
    spark, dice, vocabulary, ids_of, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        make_long_text(dice),
        *(make_prose(dice) for _ in range(30)),
    ]
    rows = [
        *zip(dice.sample(range(-50, 50), len(texts)), texts),
        (None, "no id"),
        *[(2**62, "twice")] * 2,
    ]
    output_dir = str(tmp_path / "a corpus")
    docs_df = with_conflicting_columns(table(spark, rows), "ids", "start")
    manifest_df = write_tokens(
        docs_df, output_dir, vocabulary, end_id=2, shard_ids=1000
    )
    assert manifest_df.count() > 3
    # Simulate a partially written shard left by a failed task.
    (tmp_path / "a corpus" / "tokens-000000-0000-stray.s8b").write_bytes(
        b"half written"
    )

    stored_rows = read_tokens(spark, output_dir).sort("start").collect()

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    actual = [
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in stored_rows
    ]
    assert actual == [(doc_id, [*ids_of(text), 2]) for doc_id, text in rows]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(ids) for _, ids in actual)
    )


def test_tokens_round_trip_on_mounted_filesystem(spark, vocabulary, ids_of, mounted):
    write_tokens(
        table(spark, [(1, "Some words.")]), f"{mounted}/corpus", vocabulary, end_id=2
    )
    [stored_row] = read_tokens(spark, f"{mounted}/corpus").collect()
    assert np.frombuffer(stored_row.ids, TOKEN_ID_DTYPE).tolist() == [
        *ids_of("Some words."),
        2,
    ]


def test_empty_corpus_round_trips(spark, vocabulary, tmp_path):
    assert write_tokens(table(spark, []), str(tmp_path), vocabulary, end_id=2).isEmpty()
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_stored_tokens_query_matches_reference_tokenizer(spark, small, ids_of):
    expected, offset = [], 0
    for doc in sorted(read_rows(small, DOCUMENTS), key=lambda doc: doc["doc_id"]):
        ids = np.array([*ids_of(doc["text"]), 2], TOKEN_ID_DTYPE)
        expected.append((doc["doc_id"], offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert sorted(queries.stored_tokens(spark, small).collect()) == expected
