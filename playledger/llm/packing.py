"""Harmonic bin packing (Lee and Lee, 1985) of documents into training sequences.

A piece is in size class ``k`` if ``k`` pieces of its length fit into a sequence but ``k + 1`` do
not. A sequence of class ``k`` holds exactly ``k`` such pieces, so packing needs no search and no
state from other sequences. Each task packs its own partition, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.corpus import sanitized_text
from playledger.llm.tasks import arrow_schema, make_record_batch
from playledger.llm.tokens import TOKEN_ID_DTYPE, make_tokenize_fn

CAPACITY = 2048

_BATCH_IDS = 2**20
_SEQUENCES_SCHEMA = (
    "size_class int, n_tokens bigint, ids binary, pieces array<struct<"
    "doc_id:bigint,start:bigint,length:bigint,doc_tokens:bigint,offset:bigint>>"
)


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return _Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


def piece_lengths(n_tokens: int, capacity: int, max_padding: float) -> Iterator[int]:
    """Yield the lengths of the pieces a document is split into.

    The remaining tokens form one piece if a sequence of such pieces stays within ``max_padding``.
    Otherwise the longest piece of the next size class is split off, leaving a much shorter remainder.
    """
    while n_tokens:
        fits_unsplit = (
            n_tokens <= capacity and capacity % n_tokens <= max_padding * capacity
        )
        length = n_tokens if fits_unsplit else capacity // (capacity // n_tokens + 1)
        yield length
        n_tokens -= length


def _pack_contiguously(
    pieces: Iterable[_Piece], capacity: int
) -> Iterator[list[_Piece]]:
    """Concatenate pieces into sequences, splitting any piece that crosses a sequence boundary."""
    sequence, remaining = [], capacity
    for piece in pieces:
        while piece.length >= remaining:
            yield [*sequence, piece.part(0, remaining)]
            piece = piece.part(remaining, piece.length)
            sequence = []
            remaining = capacity
        if piece.length:
            sequence.append(piece)
            remaining -= piece.length
    if sequence:
        yield sequence


def _pack_by_size_class(
    documents: Iterable[tuple[int | None, bytes]], capacity: int, max_padding: float
) -> Iterator[tuple[int | None, list[_Piece]]]:
    """Yield ``(size_class, pieces)`` per sequence, keeping at most one sequence open per class."""
    open_sequences = defaultdict(list)
    for doc_id, ids in documents:
        document = _Piece(doc_id, len(ids) // TOKEN_ID_DTYPE.itemsize, 0, ids)
        start = 0
        for length in piece_lengths(document.length, capacity, max_padding):
            size_class = capacity // length
            open_sequences[size_class].append(document.part(start, start + length))
            start += length
            if len(open_sequences[size_class]) == size_class:
                yield size_class, open_sequences.pop(size_class)
    for sequence in _pack_contiguously(
        chain.from_iterable(open_sequences.values()), capacity
    ):
        yield None, sequence


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_padding: float = 0.04,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack into sequences of up to ``capacity`` tokens.

    Returns one row per sequence: a unique but non-consecutive ``sequence_id``, ``size_class``,
    ``n_tokens``, ``ids`` and ``pieces``. The ids are padded to ``capacity`` with ``pad_id``,
    unless ``n_tokens`` is a power of two. Each piece records its document's ``doc_id`` and
    ``doc_tokens``, its ``start`` in the document, its ``length`` and its ``offset`` in the sequence.

    Documents are split so that the padding fraction of a sequence is at most ``max_padding``; at
    0.5 they are split only at multiples of ``capacity``. Sequences still open at the end of a
    partition are repacked contiguously with a null size class, so only the last sequence of each
    partition can exceed the padding limit.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only ``end_id``, other columns are ignored, and empty input produces no sequences. Partitions
    are sorted by id and then text, so that task retries produce the same sequences.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive, and max_padding must not be negative"
        )
    tokenize = make_tokenize_fn(docs.sparkSession, tokenizer_path, end_id)
    schema = arrow_schema(_SEQUENCES_SCHEMA)
    pad_bytes = np.array([pad_id], TOKEN_ID_DTYPE).tobytes()

    def build_row(size_class: int | None, pieces: list[_Piece]) -> tuple:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        n_pad_tokens = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
        piece_structs = [
            (p.doc_id, p.start, p.length, p.doc_tokens, offset)
            for p, offset in zip(pieces, offsets)
        ]
        return (
            size_class,
            n_tokens,
            b"".join(p.ids for p in pieces) + pad_bytes * n_pad_tokens,
            piece_structs,
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            build_row(*sequence)
            for sequence in _pack_by_size_class(
                tokenize(batches), capacity, max_padding
            )
        )
        while batch_rows := list(islice(rows, _BATCH_IDS // capacity + 1)):
            yield make_record_batch(list(zip(*batch_rows)), schema)

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    sequences = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCES_SCHEMA
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack` output into one row per piece, with its ``ids`` and checksum ``ids_crc32``."""
    byte_offset, n_bytes = (
        F.col(name).cast("int") * TOKEN_ID_DTYPE.itemsize
        for name in ("offset", "length")
    )
    ids = F.col("ids").substr(byte_offset + 1, n_bytes)
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )
