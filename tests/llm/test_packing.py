from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from playledger.llm import queries
from playledger.llm.corpus import DOCUMENTS
from playledger.llm.packing import pack, piece_lengths
from playledger.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_prose,
    table,
    make_long_text,
    with_conflicting_columns,
)
from tests.support.files import read_rows


def test_splitting_bounds_piece_count_and_padding():
    for n_tokens in range(1, 4200):
        lengths = list(piece_lengths(n_tokens, 2048, 0.04))
        assert sum(lengths) == n_tokens and len(lengths) <= n_tokens // 2048 + 4
        assert all(2048 % length <= 0.04 * 2048 for length in lengths)
        assert len(list(piece_lengths(n_tokens, 2048, 0.5))) == -(-n_tokens // 2048)


@pytest.mark.parametrize(("capacity", "max_padding"), [(128, 0.04), (100, 0.5)])
def test_packs_edge_case_rows_exactly_once_by_size_class(
    spark, dice, vocabulary, ids_of, capacity, max_padding
):
    texts = [
        *EDGE_CASE_TEXTS,
        make_long_text(dice),
        *(make_prose(dice, dice.randint(1, 6)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    docs_df = with_conflicting_columns(table(spark, rows), "sequence_id", "ids")

    sequences = pack(docs_df, vocabulary, 1, capacity, max_padding, pad_id=7).collect()

    packed_tokens = Counter()
    for sequence in sequences:
        ids, n_tokens = (
            np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist(),
            sequence.n_tokens,
        )
        lengths = [piece.length for piece in sequence.pieces]
        assert [*(piece.offset for piece in sequence.pieces), n_tokens] == list(
            accumulate(lengths, initial=0)
        )
        assert n_tokens <= capacity and ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (capacity - n_tokens)
        )
        if k := sequence.size_class:
            assert [capacity // length for length in lengths] == [k] * k
        for p in sequence.pieces:
            packed_tokens.update(
                (p.doc_id, p.doc_tokens, p.start + i, ids[p.offset + i])
                for i in range(p.length)
            )
    tokenized_docs = [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.size_class is None for sequence in sequences) < 0.05 * len(
        sequences
    )


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert pack(table(spark, []), vocabulary, 1).isEmpty()


def test_query_covers_every_document_with_low_padding(spark, small, ids_of):
    pieces = queries.packed_pieces(spark, small).sort("start").collect()
    packed_counts = defaultdict(int)
    tokens_by_doc = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 1], TOKEN_ID_DTYPE)
        for doc in read_rows(small, DOCUMENTS)
    }
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert sum(packed_counts.values()) > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
