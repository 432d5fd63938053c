"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Ids are serialized as little-endian uint32; read them with ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)``.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from playledger.llm.tasks import limit_arrow_batch_size, cache_per_worker, chunk_by_size

TOKEN_ID_DTYPE = np.dtype("<u4")

Tokenize = Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[int | None, bytes]]]
Encode = Callable[[pa.Array], pa.Array]

_BLOCK_BYTES = 4 * 2**20
_WORDS_PER_CALL = 256

# Latin-1 letters, which normalization leaves unchanged apart from lowercasing.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))

# Tokenizer pipeline that lowercases, removes whitespace and splits letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is known to encode words independently and mark their ends."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and (model.get("end_of_word_suffix"), model.get("dropout")) == ("</w>", None)
        and all(f"{byte}</w>" in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch(r"<\S+>", t["content"]) and not t["single_word"]
            for t in added_tokens
        )
    )


def _make_full_text_encoder(tokenizer: Tokenizer) -> Encode:
    def encode(texts: pa.Array) -> pa.Array:
        ids_per_text = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in ids_per_text],
            pa.binary(),
        )

    return encode


def _encode_deduplicated(encode: Encode, texts: pa.Array) -> pa.Array:
    distinct = texts.dictionary_encode()
    return encode(distinct.dictionary).take(distinct.indices)


class _WordEncoder:
    """Encodes each distinct word in a batch once, then concatenates the token ids for each text.

    Most words are Latin letters with optional trailing punctuation. Their letters need neither
    normalization nor pre-tokenization, which dominate the runtime, so they are passed directly to
    the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._of_anything = _make_full_text_encoder(tokenizer)
        self._bare = Tokenizer(tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        vocabulary = self._bare.get_vocab()
        self._word_ends = [
            token_id for token, token_id in vocabulary.items() if token.endswith("</w>")
        ]

    def _of_letters(self, words: pa.Array) -> pa.Array:
        word_array = words.to_numpy(False)
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        lines = (
            " ".join(word_array[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        )
        ids_per_line = (self._bare.encode_batch_fast([line])[0].ids for line in lines)
        ids = np.fromiter(chain.from_iterable(ids_per_line), TOKEN_ID_DTYPE)
        word_bounds = np.append(
            0, np.flatnonzero(np.isin(ids, self._word_ends, kind="table")) + 1
        )
        n_nonempty_before = np.append(
            0, np.cumsum(pc.binary_length(words).to_numpy() > 0)
        )
        offsets = (word_bounds[n_nonempty_before] * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _of_words(self, words: pa.Array) -> pa.Array:
        prefixes = pc.ascii_rtrim(words, punctuation)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        use_fast_path = pc.equal(
            pc.binary_join_element_wise(prefixes, suffixes, ""), words
        )
        return pc.binary_join_element_wise(
            _encode_deduplicated(
                self._of_letters, pc.utf8_lower(pc.if_else(use_fast_path, prefixes, ""))
            ),
            _encode_deduplicated(
                self._of_anything, pc.if_else(use_fast_path, suffixes, words)
            ),
            b"",
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = _encode_deduplicated(self._of_words, words.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _make_encoder(definition: str) -> Encode:
    # A Spark task has one core, but the library would otherwise start one thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_per_word_encoding(json.loads(definition)):
        return _WordEncoder(tokenizer)
    return _make_full_text_encoder(tokenizer)


def make_tokenize_fn(spark: SparkSession, tokenizer_path: str, end_id: int) -> Tokenize:
    """Return a task function that maps ``doc_id, text`` batches to ``(doc_id, token ids)`` pairs.

    The only special token added is ``end_id`` after each text. The tokenizer file is read on the
    driver and broadcast, so executors do not need access to it.
    """
    limit_arrow_batch_size(spark)
    get_encoder = cache_per_worker(
        spark, Path(tokenizer_path).read_text("utf-8"), _make_encoder
    )
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        encode = get_encoder()
        for batch in batches:
            for block in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _BLOCK_BYTES
            ):
                ids = pc.binary_join_element_wise(
                    encode(batch["text"][block]), end_bytes, b""
                )
                yield from zip(batch["doc_id"][block].to_pylist(), ids.to_pylist())
                # Arrow would otherwise retain freed memory, even while the worker runs other stages.
                pa.default_memory_pool().release_unused()

    return tokenize
