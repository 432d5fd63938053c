"""Read and write a tokenized corpus as Simple-8b encoded shards, in ascending ``doc_id`` order.

A corpus is a folder of shard files plus a Parquet table, ``manifest``, which lists each shard's
``file`` and its ``start`` token offset in the corpus. A shard holds whole documents and consists
of these little-endian sections::

    words       uint64      the encoded token ids
    blocks      int64 x 3   token, word and escape offsets of each block, then the three totals
    documents   int64 x 3   doc_id, a non-null flag for doc_id, and the token count
    escapes     uint32      the escaped token ids
    footer      int64 x 4   the row count of each section, followed by the 8 bytes of `MAGIC`

Each task attempt writes to unique file names, and a shard is committed only once it is in the
manifest. A lost executor can leave an orphaned file, but never a corrupt or duplicate document.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm import simple8b
from playledger.llm.corpus import sanitized_text
from playledger.llm.tasks import arrow_schema, make_record_batch, chunk_by_size
from playledger.llm.tokens import TOKEN_ID_DTYPE, make_tokenize_fn
from playledger.sources import filesystem
from playledger.sources.scratch import write_and_read_back

MAGIC = b"S8BTOK01"
SHARD_IDS = 2**28

_BATCH_IDS = 2**19
_SECTIONS = {
    "words": np.dtype("<u8"),
    "blocks": np.dtype(("<i8", 3)),
    "documents": np.dtype(("<i8", 3)),
    "escapes": TOKEN_ID_DTYPE,
}
_FOOTER_BYTES = 8 * len(_SECTIONS) + len(MAGIC)
_SHARDS_SCHEMA = "task int, number int, file string, n_documents bigint, n_ids bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

Document = tuple[int | None, bytes]


def _chunk_documents(
    documents: Iterable[Document], n_ids: int
) -> Iterator[Iterator[Document]]:
    """Split whole documents into consecutive chunks, ending each once it reaches ``n_ids`` tokens."""
    documents = iter(documents)

    def iter_chunk(first: Document) -> Iterator[Document]:
        remaining_bytes = n_ids * TOKEN_ID_DTYPE.itemsize
        for document in chain([first], documents):
            yield document
            remaining_bytes -= len(document[1])
            if remaining_bytes <= 0:
                return

    return map(iter_chunk, documents)


def write_shard(file: pa.NativeFile, documents: Iterable[Document]) -> tuple[int, int]:
    """Stream documents into one shard and return its document and token counts."""
    blocks = [np.zeros((1, 3), np.int64)]
    doc_entries = []
    escapes = []
    for batch in map(list, _chunk_documents(documents, _BATCH_IDS)):
        ids = np.frombuffer(b"".join(ids for _, ids in batch), TOKEN_ID_DTYPE)
        encoded = simple8b.encode(ids)
        file.write(encoded.words.astype(_SECTIONS["words"]).tobytes())
        n_ids = np.diff(np.arange(0, len(ids), simple8b.BLOCK_IDS), append=len(ids))
        blocks.append(np.column_stack([n_ids, encoded.blocks]))
        escapes.append(encoded.escapes)
        doc_entries.append(
            np.array(
                [
                    (
                        doc_id or 0,
                        doc_id is not None,
                        len(ids) // TOKEN_ID_DTYPE.itemsize,
                    )
                    for doc_id, ids in batch
                ]
            )
        )
    offsets = np.concatenate(blocks).cumsum(axis=0).astype("<i8")
    sections = [
        offsets,
        np.concatenate(doc_entries).astype("<i8"),
        np.concatenate(escapes),
    ]
    total_ids, total_words, _ = offsets[-1].tolist()
    footer = np.array([total_words, *map(len, sections)], "<i8")
    file.write(b"".join(section.tobytes() for section in [*sections, footer]) + MAGIC)
    return len(sections[1]), total_ids


class Shard:
    """Random-access reader for an open shard file that reads and decodes only requested blocks."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if not footer.endswith(MAGIC):
            raise ValueError("not a token shard, or one that is cut short")
        n_rows = dict(
            zip(_SECTIONS, np.frombuffer(footer, "<i8", len(_SECTIONS)).tolist())
        )
        sizes = [n_rows[name] * dtype.itemsize for name, dtype in _SECTIONS.items()]
        self._file = file
        self._origins = dict(zip(_SECTIONS, np.cumsum([0, *sizes])))
        self._blocks = self._rows("blocks", 0, n_rows["blocks"])
        doc_ids, has_id, self.lengths = self._rows(
            "documents", 0, n_rows["documents"]
        ).T.copy()
        self.doc_ids = np.ma.array(doc_ids, mask=has_id == 0)
        self.starts = self.lengths.cumsum() - self.lengths

    def _rows(self, section: str, start: int, end: int) -> np.ndarray:
        dtype = _SECTIONS[section]
        offset = self._origins[section] + start * dtype.itemsize
        return np.frombuffer(
            self._file.read_at((end - start) * dtype.itemsize, offset), dtype
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids from offset ``start`` to ``end`` (exclusive)."""
        start_offsets = self._blocks[
            np.searchsorted(self._blocks[:, 0], start, "right") - 1
        ]
        end_offsets = self._blocks[np.searchsorted(self._blocks[:, 0], end)]
        words = self._rows("words", start_offsets[1], end_offsets[1])
        escapes = self._rows("escapes", start_offsets[2], end_offsets[2])
        return simple8b.decode(words, escapes)[
            start - start_offsets[0] : end - start_offsets[0]
        ]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = SHARD_IDS,
) -> DataFrame:
    """Write each text's token ids, followed by ``end_id``, to a new corpus and return its manifest.

    ``folder`` is a Spark path, such as a mount point or ``s3a://`` URI, and must not already hold
    a corpus. Tasks write to the underlying filesystem through Arrow.
    A shard is closed when its task ends, or after the document that brings it to ``shard_ids`` ids.

    Every row is written, including duplicates. Rows are sorted by ``doc_id``, nulls first, then
    by text hash. A null or empty text is stored as just ``end_id``, and long texts are not
    truncated. Other columns are ignored, and an empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenize = make_tokenize_fn(spark, tokenizer_path, end_id)
    schema = arrow_schema(_SHARDS_SCHEMA)
    uri = filesystem.create_folder_uri(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, (fs, root) = TaskContext.get().partitionId(), FileSystem.from_uri(
            uri
        )
        for shard_index, documents in enumerate(
            _chunk_documents(tokenize(batches), shard_ids)
        ):
            name = f"tokens-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.s8b"
            with fs.open_output_stream(filesystem.join(root, name)) as file:
                totals = write_shard(file, documents)
            yield make_record_batch(
                [[value] for value in (partition_id, shard_index, name, *totals)],
                schema,
            )

    sorted_docs = docs.select("doc_id", sanitized_text().alias("text")).sort(
        "doc_id", F.xxhash64("text")
    )
    start = F.sum("n_ids").over(Window.orderBy("task", "number")) - F.col("n_ids")
    shards = (
        sorted_docs.mapInArrow(write_partition, _SHARDS_SCHEMA)
        .withColumn("start", start)
        .drop("task", "number")
    )
    return write_and_read_back(shards, filesystem.join(folder, "manifest"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as ``doc_id, start, n_tokens, ids``; ``start`` is the global token offset."""
    uri = filesystem.create_folder_uri(spark, folder)
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_documents(shard: Shard, shard_offset: int) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(shard.lengths, _BATCH_IDS):
            starts, lengths = shard.starts[chunk], shard.lengths[chunk]
            ids = shard.ids(starts[0], starts[-1] + lengths[-1]).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            ids_per_doc = [
                part.tobytes() for part in np.split(ids, starts[1:] - starts[0])
            ]
            yield make_record_batch(
                [shard.doc_ids[chunk], shard_offset + starts, lengths, ids_per_doc],
                schema,
            )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(filesystem.join(root, entry["file"])) as file:
                yield from read_documents(Shard(file), entry["start"])

    manifest = spark.read.parquet(filesystem.join(folder, "manifest")).select(
        "file", "start"
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )
