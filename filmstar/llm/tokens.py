"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filmstar.llm.batches import sizes_to_offsets, group_positions, slice_batches
from filmstar.llm.frames import prepare_for_python_udf

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 6 * 2**20
_WORDS_PER_STEP = 2_000

# Words that the pre-tokenizer regex never splits, and the byte-to-character mapping that a
# byte-level vocabulary uses to represent non-printable bytes.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]*")
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_STAND_INS = {byte: byte for byte in range(256)}
_STAND_INS |= {byte: 256 + i for i, byte in enumerate(_INVISIBLE_BYTES)}


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize (doc_id, text) rows into (doc_id, piece, start, length, ids) rows.

    ``eos_id`` is appended to every document, so a null or empty text has length 1. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder and all others are
    full. ``start`` is the piece's token offset within the document, and ``ids`` holds its token
    ids as little-endian unsigned 32-bit integers.

    Every row is encoded, including duplicates and rows with a null id; other columns are ignored.
    ``tokenizer_path`` points to a ``tokenizers`` JSON file. It is read on the driver, so executors
    do not need access to it.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            encoder = encoder or WordEncoder(tokenizer_json)
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                _ID_TYPE, copy=False
            )
            yield _pieces(batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity)
            pa.default_memory_pool().release_unused()

    text = F.coalesce("text", F.lit("")).alias("text")
    texts = documents.select(F.col("doc_id").cast("bigint"), text)
    return prepare_for_python_udf(texts).mapInArrow(tokenize_batches, _PIECES)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_index, piece_index = group_positions(-(-doc_lengths // capacity))
    lengths = np.where(
        piece_index == 0, (doc_lengths[doc_index] - 1) % capacity + 1, capacity
    )
    offsets = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_index],
            "length": lengths.astype(np.int64),
            "ids": _array_from_offsets(ids, offsets * _ID_TYPE.itemsize, pa.binary()),
        }
    )


class WordEncoder:
    """Tokenizer wrapper that produces the same token ids but caches them per distinct word.

    A byte-level tokenizer splits its input with a fixed regex and encodes the parts independently.
    This class splits texts only where that regex always splits and caches the ids of the resulting
    words. For any other type of tokenizer, each text is treated as a single word.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._splits_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and not any(map(_PLAIN_WORD.fullmatch, self._added_tokens))
        )
        self._model = self._tokenizer.model
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        is_boundary = np.append(self._word_starts(data, texts, text_offsets), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._ids_of(_array_from_offsets(data, word_offsets, pa.string()))
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.flatten().to_numpy(), id_offsets

    def _word_starts(
        self, data: np.ndarray, texts: pa.Array, offsets: np.ndarray
    ) -> np.ndarray:
        is_start = np.zeros(len(data), bool)
        if not self._splits_words:
            return is_start
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_visible = (data > ord(" ")) & (data <= ord("~"))
        is_separator = (data == ord(" ")) | (data == ord("\n"))
        # UTF-8 lead bytes of the characters U+00C0 to U+07FF, none of which is whitespace.
        is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
        is_start[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_start[1:] |= is_visible[:-1] & is_separator[1:]
        is_start[2:] |= is_two_byte_lead[:-2] & is_separator[2:]
        is_start[2:] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
        # An added token may span several words, so texts that contain one are not split.
        for token in self._added_tokens:
            for i in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_start[offsets[i] : offsets[i + 1]] = False
        return is_start

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        id_arrays = [self._ids]
        for start in range(n_cached, len(self._words), _WORDS_PER_STEP):
            new_words = self._words[start : start + _WORDS_PER_STEP].to_pylist()
            id_arrays.append(
                pa.array([*map(self._encode_word, new_words)], self._ids.type)
            )
        self._ids = pa.concat_arrays(id_arrays)
        return self._ids.take(dict_encoded.indices[n_cached:])

    def _encode_word(self, word: str) -> list[int]:
        if self._splits_words and _PLAIN_WORD.fullmatch(word):
            byte_level_word = word.encode().decode("latin-1").translate(_STAND_INS)
            return [token.id for token in self._model.tokenize(byte_level_word)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def _array_from_offsets(
    data: np.ndarray, byte_offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(byte_offsets) - 1, buffers)
